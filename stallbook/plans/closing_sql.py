"""DuckDB reference queries for auditing and cleaning up externally maintained accounting records."""

from stallbook.plans.maintenance_sql import LEDGER_REBUILD_SQL
from stallbook.schemas import CANCELLED_SCHEMA, LEDGER_SCHEMA

_ENTRY = f"row({', '.join(LEDGER_SCHEMA.names)})"
_GROUPED_ENTRIES_SQL = f"""
SELECT operation_id, file_date, transaction_type, count(*) AS n, sum(amount)::DECIMAL(28,4) AS total,
       list_sort(list({_ENTRY})) AS entries
"""

LEDGER_AUDIT_SQL = f"""
SELECT operation_id, file_date, transaction_type,
       CASE WHEN s.n IS NULL THEN 'missing' WHEN e.n IS NULL THEN 'orphan' WHEN s.n <> e.n THEN 'row_count'
            WHEN s.total IS DISTINCT FROM e.total THEN 'amount' ELSE 'details' END AS finding,
       coalesce(s.n, 0) AS stored_rows, coalesce(e.n, 0) AS expected_rows,
       s.total AS stored_amount, e.total AS expected_amount
FROM ({_GROUPED_ENTRIES_SQL} FROM ledger_history GROUP BY 1, 2, 3) s
FULL JOIN ({_GROUPED_ENTRIES_SQL} FROM ({LEDGER_REBUILD_SQL}) GROUP BY 1, 2, 3) e USING (operation_id, file_date, transaction_type)
WHERE s.entries IS DISTINCT FROM e.entries
"""

CANCELLED_CLEANUP_SQL = f"""
SELECT *, count(*) OVER own AS stored_rows, min(file_date) OVER own AS first_file_date
FROM cancelled_history
WHERE operation_id = '' OR operation_id NOT IN (SELECT unnest(string_split(operation_id, ',')) FROM sales_history)
WINDOW own AS (PARTITION BY operation_id)
QUALIFY row_number() OVER (own ORDER BY file_date DESC, status = 'pending',
                           {", ".join(f"{name} DESC NULLS LAST" for name in CANCELLED_SCHEMA.names)}) = 1
"""
