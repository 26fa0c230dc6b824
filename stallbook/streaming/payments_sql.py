"""DuckDB SQL for the streaming payment tables after all input has been processed."""

from stallbook.plans.common_sql import (
    CURRENT_OPERATIONS,
    CREATED_TIMESTAMP,
    NOT_SHIPPING,
    total,
)

STREAM_OPERATIONS_UPSERT_SQL = f"""
SELECT * EXCLUDE (row_no, drop_date)
FROM {CURRENT_OPERATIONS}
JOIN (SELECT operation_id, min(file_date) AS first_file_date FROM activities GROUP BY ALL) USING (operation_id)
"""

STREAM_DAILY_PAYMENT_TOTALS_SQL = f"""
SELECT moment::DATE AS sale_day, payment_type, count(*) AS payments, {total("transaction_amount")} AS amount_total
FROM (SELECT DISTINCT operation_id, {CREATED_TIMESTAMP} AS moment, payment_type, transaction_amount
      FROM activities WHERE status = 'approved' AND {NOT_SHIPPING} AND moment IS NOT NULL)
GROUP BY ALL
"""

STREAM_SETTLEMENT_MATCH_SQL = f"""
SELECT DISTINCT operation_id, {CREATED_TIMESTAMP}::DATE AS created_on, settlement_date, s.transaction_amount AS settled_amount,
       settlement_date - created_on AS lag_days
FROM activities JOIN settlement s ON source_id = operation_id
WHERE status = 'approved' AND transaction_type = 'SETTLEMENT' AND lag_days BETWEEN 0 AND 30
"""
