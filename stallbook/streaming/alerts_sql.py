"""DuckDB SQL for the reorder alerts after all order lines have been processed."""

from stallbook.plans.common_sql import STOCK_UNITS
from stallbook.plans.stocking_sql import DEMAND_PER_SKU_SQL

STREAM_REORDER_ALERTS_SQL = f"""
SELECT sku, coalesce(s.stock_units, 0) AS stock_units, date_last_sale, units_sold,
       units_sold / 30 * 20 AS sales_until_arrival
FROM ({DEMAND_PER_SKU_SQL}) LEFT JOIN {STOCK_UNITS} s USING (sku)
WHERE units_sold > 0 AND 3 * coalesce(s.stock_units, 0) < 2 * units_sold
"""
