"""DuckDB SQL for the final state of the maintained tables after all drops are merged."""

from stallbook.plans.common_sql import CURRENT_COSTS, CURRENT_OPERATIONS, CURRENT_SALES
from stallbook.plans.reconciliation_sql import EARNINGS, build_ledger_sql

SALES_REPORT_UPSERT_SQL = f"SELECT * EXCLUDE (drop_date) FROM {CURRENT_SALES}"

SETTLEMENT_MERGE_SQL = """
SELECT * EXCLUDE (source_file, file_date, drop_date), min(file_date) AS first_file_date, max(file_date) AS file_date
FROM settlement GROUP BY ALL
"""

OPERATION_STATE_HISTORY_SQL = """
WITH daily AS (
    SELECT *, [status, status_detail, shipment_status, amount_refunded::VARCHAR] AS state FROM activities
    QUALIFY row_number() OVER (PARTITION BY operation_id, file_date ORDER BY source_file DESC, row_no DESC) = 1
),
changes AS (FROM daily QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY operation_id ORDER BY file_date))
SELECT operation_id, row_number() OVER w AS version_no, status, status_detail, shipment_status, amount_refunded,
       file_date AS valid_from, lead(file_date) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY operation_id ORDER BY file_date)
"""

LISTING_COST_HISTORY_SQL = """
WITH grid AS (
    SELECT listing_id, unnest((SELECT list(DISTINCT snapshot_date) FROM listing_costs)) AS snapshot_date
    FROM (SELECT DISTINCT listing_id FROM listing_costs WHERE listing_id IS NOT NULL)
),
costs AS (
    SELECT listing_id, snapshot_date, max(unit_cost) AS unit_cost
    FROM grid LEFT JOIN listing_costs USING (listing_id, snapshot_date) GROUP BY ALL
),
changes AS (
    FROM costs QUALIFY unit_cost IS DISTINCT FROM lag(unit_cost) OVER (PARTITION BY listing_id ORDER BY snapshot_date)
)
SELECT listing_id, snapshot_date AS valid_from, lead(snapshot_date) OVER w AS valid_to, unit_cost,
       lag(unit_cost IGNORE NULLS) OVER w AS previous_cost
FROM changes WINDOW w AS (PARTITION BY listing_id ORDER BY snapshot_date) QUALIFY unit_cost IS NOT NULL
"""

LATE_REFUND_MERGE_SQL = f"""
WITH refunds AS (
    SELECT list, sum(amount_refunded)::DECIMAL(18,4) AS refund
    FROM (SELECT DISTINCT operation_id AS list, unnest(string_split(operation_id, ',')) AS item FROM sales_history)
    JOIN {CURRENT_OPERATIONS} ON item = operation_id AND amount_refunded > 0 GROUP BY list
)
SELECT h.* REPLACE (coalesce(refund, amount_refunded) AS amount_refunded,
                    coalesce(refund, transaction_amount) AS transaction_amount,
                    {", ".join(f"if(refund IS NULL, {name}, 0) AS {name}" for name in EARNINGS)}),
       refund IS NOT NULL AS corrected
FROM sales_history h LEFT JOIN refunds ON list = if(amount_refunded = 0, operation_id, NULL)
"""

PRODUCT_COST_BACKFILL_SQL = f"""
SELECT h.* REPLACE (coalesce(product_cost, (quantity::DECIMAL(20,12) * unit_cost)::DECIMAL(18,4)) AS product_cost),
       unit_cost IS NOT NULL AS backfilled
FROM sales_history h
LEFT JOIN {CURRENT_COSTS} ON listing_id = if(product_cost IS NULL AND date_created >= DATE '2023-06-01', item_id, NULL)
"""

LEDGER_REBUILD_SQL = build_ledger_sql("FROM sales_history")
