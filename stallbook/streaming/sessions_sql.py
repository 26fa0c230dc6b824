"""DuckDB SQL for the payment sessions after all input has been processed."""

from stallbook.plans.common_sql import CREATED_TIMESTAMP, NOT_SHIPPING

STREAM_PAYMENT_SESSIONS_SQL = f"""
WITH attempts AS (
    SELECT *, {CREATED_TIMESTAMP} AS moment FROM activities
    WHERE external_reference IS NOT NULL AND {NOT_SHIPPING} AND moment IS NOT NULL
),
gaps AS (SELECT *, moment - lag(moment) OVER (PARTITION BY external_reference ORDER BY moment) AS gap FROM attempts),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY external_reference ORDER BY moment)
                  AS session
    FROM gaps
)
SELECT external_reference, min(moment) AS first_at, max(moment) AS last_at, count(DISTINCT operation_id) AS attempts,
       count(DISTINCT operation_id) FILTER (status = 'rejected') AS rejected
FROM numbered GROUP BY external_reference, session
"""
