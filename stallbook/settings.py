"""Seller-configurable business rules."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Rules for reconciling sales and for reordering stock."""

    # Payment statuses indicating that no funds were received.
    failed_statuses: tuple[str, ...] = ("cancelled", "rejected", "pending")
    # Fallback channel for sales missing from the sales report.
    default_channel: str = "Mercado Libre"
    # Letters of the marketplace site code, which payment exports add around a listing id.
    site_letters: str = "MCO"
    # Sales before this date get no product cost, because the cost sheet does not cover them.
    cost_start: date = date(2023, 6, 1)
    # File name prefix of the seller's cost workbooks.
    cost_file_prefix: str = "Product_Costs"
    # Whether the load's lookup joins use null-safe equality.
    match_null_keys: bool = True

    # Daily demand is units sold from `lookback_days` before a SKU's last sale through it, divided by `velocity_days`.
    lookback_days: int = 30
    velocity_days: int = 30
    # An order takes `lead_time_days` to arrive and should then cover `target_cover_days` of demand.
    lead_time_days: int = 20
    target_cover_days: int = 60
    max_cover_days: int = 365

    # Days-of-cover bucket labels: sold out, one per upper bound in days, and above the highest bound.
    sold_out_label: str = "agotado"
    cover_buckets: tuple[tuple[int, str], ...] = (
        (7, "0 - 7 días"),
        (15, "7 - 15 días"),
        (30, "15 - 30 días"),
        (60, "1 - 2 meses"),
        (90, "2 - 3 meses"),
        (180, "3 - 6 meses"),
    )
    overstock_label: str = "> 6 meses"


DEFAULTS = Settings()
