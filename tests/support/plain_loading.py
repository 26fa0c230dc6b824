"""Reference implementation of the incremental load that processes drops sequentially in DuckDB."""

from stallbook.plans.sales_steps_sql import (
    APPENDED_FAILURES_SQL,
    APPENDED_LEDGER_SQL,
    APPENDED_SALES_SQL,
    SALES_AFTER_LOAD_SQL,
)
from tests.support.compare import create_duckdb, to_row_dicts

_APPEND_QUERIES = {
    "sales": APPENDED_SALES_SQL,
    "ledger": APPENDED_LEDGER_SQL,
    "cancelled": APPENDED_FAILURES_SQL,
}


def load_drops_sequentially(input_dir):
    """Return the rows appended to each table and a connection whose ``sales_history`` is the final sales table."""
    source_db = create_duckdb(input_dir)
    batch_db = create_duckdb(input_dir)
    appended_rows = {table: [] for table in _APPEND_QUERIES}
    for (drop_date,) in source_db.sql(
        "SELECT DISTINCT drop_date FROM activities ORDER BY 1"
    ).fetchall():
        filters = dict.fromkeys(
            ("activities", "settlement", "sales_report"), f"drop_date = '{drop_date}'"
        )
        filters["listing_costs"] = (
            f"snapshot_date <= '{drop_date}' QUALIFY snapshot_date = max(snapshot_date) OVER ()"
        )
        feeds = {
            name: source_db.sql(f"FROM {name} WHERE {condition}").to_arrow_table()
            for name, condition in filters.items()
        }
        if not all(table.num_rows for table in feeds.values()):
            continue
        for name, table in feeds.items():
            batch_db.register(name, table)
        for table, sql in _APPEND_QUERIES.items():
            appended_rows[table] += [
                {**row, "drop_date": drop_date}
                for row in to_row_dicts(batch_db.sql(sql))
            ]
        batch_db.register(
            "sales_history", batch_db.sql(SALES_AFTER_LOAD_SQL).to_arrow_table()
        )
    return appended_rows, batch_db
