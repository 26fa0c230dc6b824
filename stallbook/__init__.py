"""Spark jobs for a marketplace seller's bookkeeping and inventory planning."""

from stallbook.session import build_session
from stallbook.settings import Settings

__all__ = ["Settings", "build_session"]
