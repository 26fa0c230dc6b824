"""DuckDB SQL for replenishment planning and the stock and demand reports."""

from stallbook.plans.common_sql import (
    CURRENT_COSTS,
    CURRENT_SALES,
    CREATED_TIMESTAMP,
    REPORTED_SALE_DATE,
    STOCK_UNITS,
    select_latest_snapshot,
    total,
)

DEMAND_PER_SKU_SQL = """
SELECT sku, date_last_sale, date_last_sale - 30 AS start_date_range,
       if(sku IS NULL, 0, sum(quantity) FILTER (date_last_sale - date_created <= 30)) AS units_sold
FROM (SELECT *, max(date_created) OVER (PARTITION BY sku) AS date_last_sale FROM sales_history)
GROUP BY sku, date_last_sale
"""

STOCK_BY_LOCATION_SQL = f"""
SELECT h.*, coalesce(f.full_units, 0) AS full_units, home_units + coalesce(f.full_units, 0) AS total_units
FROM {select_latest_snapshot("stock_home")} h LEFT JOIN {select_latest_snapshot("stock_full")} f ON sku IS NOT DISTINCT FROM ml_code
"""

STOCK_WITH_DEMAND_SQL = f"""
SELECT s.*, date_last_sale, start_date_range, coalesce(units_sold, 0) AS units_sold
FROM ({STOCK_BY_LOCATION_SQL}) s LEFT JOIN ({DEMAND_PER_SKU_SQL}) d ON s.sku IS NOT DISTINCT FROM d.sku
"""

INVENTORY_REPLENISHMENT_SQL = f"""
SELECT * EXCLUDE (date_last_sale, start_date_range), date_last_sale, start_date_range, units_sold / 30 AS daily_avg,
       CASE WHEN total_units = 0 THEN 0 WHEN total_units IS NULL OR daily_avg = 0 THEN 365
            ELSE least(365, total_units / daily_avg) END AS days_of_inv,
       60 * daily_avg AS inv_60_days, 20 * daily_avg AS sales_until_arrival,
       total_units - sales_until_arrival AS units_avl_lt,
       if(total_units IS NULL, 0, greatest(0, inv_60_days - greatest(0, units_avl_lt))) AS suggested_order,
       CASE WHEN days_of_inv = 0 THEN 'agotado' WHEN days_of_inv <= 7 THEN '0 - 7 días'
            WHEN days_of_inv <= 15 THEN '7 - 15 días' WHEN days_of_inv <= 30 THEN '15 - 30 días'
            WHEN days_of_inv <= 60 THEN '1 - 2 meses' WHEN days_of_inv <= 90 THEN '2 - 3 meses'
            WHEN days_of_inv <= 180 THEN '3 - 6 meses' ELSE '> 6 meses' END AS inventory_time_group
FROM ({STOCK_WITH_DEMAND_SQL})
"""

_REPLENISHMENT_WITH_COSTS = (
    f"({INVENTORY_REPLENISHMENT_SQL}) LEFT JOIN {CURRENT_COSTS} USING (listing_id)"
)

SUPPLIER_ORDERS_SQL = f"""
SELECT upper(trim(provider, ' ')) AS supplier, count(*) AS line_count,
       count(*) FILTER (days_of_inv < 20) AS urgent_lines,
       sum(suggested_order) AS order_units, coalesce(sum(suggested_order * unit_cost), 0) AS order_value,
       count(*) - count(unit_cost) AS uncosted_lines
FROM {_REPLENISHMENT_WITH_COSTS} WHERE suggested_order > 0.001 GROUP BY ALL
"""

INVENTORY_VALUE_BY_COVER_SQL = f"""
SELECT *, stock_value / nullif(sum(stock_value) OVER (), 0) AS value_share
FROM (
    SELECT inventory_time_group, count(*) AS line_count, count(DISTINCT sku) AS sku_count,
           coalesce(sum(total_units) FILTER (total_units > 0), 0)::BIGINT AS stock_units,
           {total("total_units * unit_cost", "total_units > 0")} AS stock_value,
           coalesce(sum(total_units) FILTER (total_units > 0 AND unit_cost IS NULL), 0)::BIGINT AS uncosted_units
    FROM {_REPLENISHMENT_WITH_COSTS} GROUP BY ALL
)
"""

FULFILMENT_TRANSFERS_SQL = f"""
WITH stocked AS (
    SELECT sku, units_sold,
           (SELECT greatest(sum(h.home_units), 0) FROM {select_latest_snapshot("stock_home")} h WHERE h.sku = d.sku)::BIGINT
               AS home_units,
           (SELECT greatest(sum(f.full_units), 0) FROM {select_latest_snapshot("stock_full")} f WHERE f.ml_code = d.sku)::BIGINT
               AS full_units
    FROM ({DEMAND_PER_SKU_SQL}) d WHERE sku IN (SELECT ml_code FROM {select_latest_snapshot("stock_full")})
)
SELECT sku, home_units, full_units, ceil(units_sold * 20 / 30)::BIGINT - full_units AS units_needed,
       least(units_needed, home_units) AS units_to_send, greatest(units_needed - home_units, 0) AS units_short
FROM stocked WHERE units_needed > 0
"""

DEAD_STOCK_SQL = f"""
WITH sold AS (
    SELECT sku, max(date_created) AS last_sale
    FROM (SELECT sku, date_created FROM sales_history
          UNION ALL SELECT sku, {CREATED_TIMESTAMP}::DATE FROM activities WHERE status = 'approved') GROUP BY sku
)
FROM (SELECT *, (SELECT max(snapshot_date) FROM stock_home) - last_sale AS idle_days
      FROM {STOCK_UNITS} LEFT JOIN sold USING (sku))
WHERE stock_units > 0 AND (last_sale IS NULL OR idle_days > 90)
"""

UNLISTED_SKUS_SQL = f"""
WITH home AS {select_latest_snapshot("stock_home")}, fulfilment AS {select_latest_snapshot("stock_full")}
SELECT code AS sku, (SELECT coalesce(sum(full_units), 0)::BIGINT FROM fulfilment WHERE ml_code = code) AS full_units,
       (SELECT count(*) FROM sales_history h WHERE h.sku = code) AS line_count,
       (SELECT max(date_created) FROM sales_history h WHERE h.sku = code) AS last_sale,
       (SELECT min(home.sku) FROM home WHERE upper(trim(home.sku, ' ')) = upper(trim(code, ' '))) AS near_match
FROM (SELECT ml_code AS code FROM fulfilment UNION SELECT sku FROM sales_history EXCEPT SELECT sku FROM home)
WHERE code IS NOT NULL
"""

STOCK_SHEET_CHANGES_SQL = """
WITH steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM stock_home) QUALIFY previous_date IS NOT NULL
),
counts AS (SELECT sku, snapshot_date AS day, sum(home_units)::BIGINT AS units FROM stock_home GROUP BY ALL)
SELECT snapshot_date, sku, previous_date,
       CASE WHEN was.day IS NULL THEN 'added' WHEN now.day IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       was.units AS units_before, now.units AS units_after
FROM (FROM steps JOIN counts ON day = previous_date) was
FULL JOIN (FROM steps JOIN counts ON day = snapshot_date) now USING (snapshot_date, previous_date, sku)
WHERE sku IS NOT NULL AND (change_type <> 'changed' OR units_before IS DISTINCT FROM units_after)
"""

_STOCK_LEVELS = """(
    SELECT ml_code, snapshot_date, sum(full_units)::BIGINT AS units, dense_rank() OVER (ORDER BY snapshot_date) AS step
    FROM stock_full GROUP BY ml_code, snapshot_date QUALIFY ml_code IS NOT NULL AND units IS NOT NULL
)"""

STOCKOUT_EPISODES_SQL = f"""
WITH episodes AS (
    SELECT ml_code, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, count(*) AS snapshots
    FROM (SELECT *, step - row_number() OVER (PARTITION BY ml_code ORDER BY step) AS run
          FROM {_STOCK_LEVELS} WHERE units <= 0)
    GROUP BY ml_code, run
)
SELECT *, restocked_on - first_date AS days_out
FROM (SELECT *, (SELECT min(snapshot_date) FROM {_STOCK_LEVELS} l
                 WHERE l.ml_code = e.ml_code AND snapshot_date > last_date AND units > 0) AS restocked_on
      FROM episodes e)
"""

FULFILMENT_STOCK_AGE_SQL = f"""
WITH moves AS (
    SELECT ml_code, snapshot_date,
           greatest(units, 0) - lag(greatest(units, 0), 1, 0) OVER (PARTITION BY ml_code ORDER BY step) AS change
    FROM {_STOCK_LEVELS}
)
SELECT ml_code, snapshot_date AS received_on, change AS units_received,
       least(change, sum(greatest(change, 0)) OVER (PARTITION BY ml_code ORDER BY snapshot_date)
                     + sum(least(change, 0)) OVER (PARTITION BY ml_code))::BIGINT AS units_left,
       (SELECT max(snapshot_date) FROM stock_full) - snapshot_date AS age_days
FROM moves QUALIFY units_left > 0
"""

FULFILMENT_COVER_HISTORY_SQL = f"""
WITH sold AS (SELECT sku, {REPORTED_SALE_DATE} AS day, units FROM {CURRENT_SALES} WHERE sale_no IS NOT NULL),
levels AS (
    SELECT ml_code, snapshot_date, coalesce(sum(full_units), 0)::BIGINT AS full_units
    FROM stock_full WHERE ml_code IS NOT NULL GROUP BY ALL
)
SELECT *,
       CASE WHEN full_units = 0 THEN 0 WHEN units_sold = 0 THEN 365 ELSE least(365, full_units / (units_sold / 30)) END
           AS days_of_inv
FROM (SELECT levels.*, coalesce(sum(units), 0)::BIGINT AS units_sold
      FROM levels LEFT JOIN sold ON sku = ml_code AND day BETWEEN snapshot_date - 30 AND snapshot_date GROUP BY ALL)
"""

LATEST_LINE_PER_SKU_SQL = """
SELECT sku, date_created AS date_last_sale, time_created AS time_last_sale, operation_id AS last_operation_id
FROM sales_history
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY date_created DESC, time_created DESC, operation_id DESC) = 1
"""

SKU_TRAILING_DEMAND_SQL = f"""
SELECT l.*, start_date_range, units_sold, units_sold / 30 AS daily_avg,
       rank() OVER (ORDER BY l.date_last_sale DESC) AS recency_rank
FROM ({LATEST_LINE_PER_SKU_SQL}) l JOIN ({DEMAND_PER_SKU_SQL}) d ON l.sku IS NOT DISTINCT FROM d.sku
"""

VELOCITY_BACKTEST_SQL = """
SELECT sku, sale_day, units_sold, units_sold / 30 * 20 AS expected_units, actual_units,
       3 * actual_units > 2 * units_sold AS under_forecast
FROM (
    SELECT sku, sale_day, sum(quantity) FILTER (sale_day - date_created BETWEEN 0 AND 30) AS units_sold,
           coalesce(sum(quantity) FILTER (date_created - sale_day BETWEEN 1 AND 20), 0) AS actual_units
    FROM (SELECT DISTINCT sku, date_created AS sale_day FROM sales_history) JOIN sales_history USING (sku)
    WHERE sale_day <= (SELECT max(date_created) - 20 FROM sales_history) GROUP BY ALL
)
"""

SMOOTHED_WEEKLY_DEMAND_SQL = """
WITH RECURSIVE weekly AS (
    SELECT sku, date_trunc('week', date_created)::DATE AS week_start, sum(quantity) AS units
    FROM sales_history WHERE sku IS NOT NULL GROUP BY ALL
),
smoothed AS (
    SELECT *, units AS smoothed_units FROM weekly QUALIFY week_start = min(week_start) OVER (PARTITION BY sku)
    UNION ALL
    SELECT s.sku, s.week_start + 7, coalesce(w.units, 0), 0.3 * coalesce(w.units, 0) + 0.7 * smoothed_units
    FROM smoothed s LEFT JOIN weekly w ON w.sku = s.sku AND w.week_start = s.week_start + 7
    WHERE s.week_start + 7 <= (SELECT max(date_created) FROM sales_history)
)
FROM smoothed
"""
