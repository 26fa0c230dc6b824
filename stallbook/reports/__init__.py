"""Audits and reports implemented as DataFrame transformations."""
