"""DuckDB SQL for the replenishment steps not covered by `stocking_sql`."""

from stallbook.plans.stocking_sql import INVENTORY_REPLENISHMENT_SQL

LINES_BESIDE_LAST_SALE_SQL = "SELECT *, max(date_created) OVER (PARTITION BY sku) AS date_last_sale FROM sales_history"

DEMAND_WINDOW_SQL = f"""
SELECT *, date_last_sale - 30 AS start_date_range FROM ({LINES_BESIDE_LAST_SALE_SQL})
WHERE date_created >= start_date_range
"""

SALES_RATES_SQL = (
    f"SELECT sku, units_sold, daily_avg FROM ({INVENTORY_REPLENISHMENT_SQL})"
)

COVER_DAYS_SQL = f"SELECT sku, total_units, daily_avg, days_of_inv FROM ({INVENTORY_REPLENISHMENT_SQL})"

ORDER_SIZES_SQL = f"""
SELECT sku, total_units, inv_60_days, sales_until_arrival, units_avl_lt, suggested_order
FROM ({INVENTORY_REPLENISHMENT_SQL})
"""

COVER_LABELS_SQL = f"SELECT sku, days_of_inv, inventory_time_group FROM ({INVENTORY_REPLENISHMENT_SQL})"
