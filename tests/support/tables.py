"""Builders for synthetic input tables used in tests."""

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stallbook.sources.inputs import INPUT_SCHEMAS

EXPORT_DAY = date(2023, 7, 1)

_SOURCE_METADATA = {
    "source_file": "export",
    "file_date": EXPORT_DAY,
    "drop_date": EXPORT_DAY,
}
_HISTORY_AMOUNTS = (
    "transaction_amount",
    "sale_amount",
    "marketplace_fee",
    "shipping_cost_by_seller",
    "shipping_cost_by_customer",
    "coupon_fee",
    "taxes_amount",
    "net_received_amount",
    "amount_refunded",
)
# Default values for columns that are never null.
NON_NULL_DEFAULTS = {
    "activities": {**_SOURCE_METADATA, "operation_id": "1"},
    "settlement": _SOURCE_METADATA,
    "sales_report": _SOURCE_METADATA,
    "stock_home": {"snapshot_date": EXPORT_DAY},
    "stock_full": {"snapshot_date": EXPORT_DAY},
    "listing_costs": {"snapshot_date": EXPORT_DAY},
    "sales_history": {
        **dict.fromkeys(_HISTORY_AMOUNTS, 0),
        "date_created": date(2023, 6, 10),
        "time_created": "12:00:00",
        "file_date": date(2023, 6, 15),
        "operation_id": "1",
        "quantity": 1.0,
        "marketplace": "Mercado Libre",
    },
    "drop_files": {},
    "history_files": {},
}
NON_NULL_DEFAULTS["ledger_history"] = {
    **NON_NULL_DEFAULTS["sales_history"],
    "transaction_type": "sale_amount",
}
NON_NULL_DEFAULTS["cancelled_history"] = {
    **NON_NULL_DEFAULTS["sales_history"],
    "status": "rejected",
}


def make_arrow_table(name, rows):
    """Build an Arrow input table from partial row dictionaries, filling omitted columns with defaults or nulls."""
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    full_rows = []
    for row_number, row in enumerate(rows, 1):
        assert set(row) <= set(schema.names), set(row) - set(schema.names)
        row = {"row_no": row_number, **NON_NULL_DEFAULTS[name], **row}
        full_rows.append(
            {
                k: Decimal(str(v)) if k in decimal_columns and v is not None else v
                for k, v in row.items()
            }
        )
    return pa.Table.from_pylist(full_rows, schema)


def make_input_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(output_dir, **rows):
    """Write every input table as Parquet and return the directory. Tables not given in `rows` are written empty."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def read_rows(input_dir, name):
    return pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()


def payment(operation_id, checkout, **changes):
    """Build a payment row. Defaults to an approved payment of 100 with no fees and `checkout` as the order ID."""
    return {
        "operation_id": operation_id,
        "external_reference": checkout,
        "order_id": checkout,
        "date_created": "10/06/2023 12:00:00",
        "item_id": "MCO100",
        "sku": "A",
        "status": "approved",
        "operation_type": "regular_payment",
        "payment_type": "card",
        "transaction_amount": 100,
        "net_received_amount": 100,
        "marketplace_fee": 0,
        "shipping_cost": 0,
        "coupon_fee": 0,
        "amount_refunded": 0,
        **changes,
    }


def shipment(operation_id, checkout, cost, **changes):
    return payment(
        operation_id,
        checkout,
        operation_type="shipping",
        shipping_cost=cost and -cost,
        **changes,
    )


def write_dirty_copy(source_dir, output_dir):
    """Copy the tables, injecting nulls in nullable columns, duplicates and skew (one SKU on a third of sales rows)."""
    rng = random.Random(7)
    tables = {}
    for name in INPUT_SCHEMAS:
        rows = tables[name] = read_rows(source_dir, name)
        if name.endswith("_files"):
            continue
        for row in rows:
            row.update(
                {
                    k: None
                    for k in row
                    if k not in (*NON_NULL_DEFAULTS[name], "row_no")
                    and rng.random() < 0.01
                }
            )
        if "row_no" not in INPUT_SCHEMAS[name].names:
            rows += [dict(row) for row in rng.sample(rows, len(rows) // 20)]
    history = tables["sales_history"]
    hot_key = {
        name: next(row[name] for row in history if row[name])
        for name in ("sku", "item_id")
    }
    for row in rng.sample(history, len(history) // 3):
        row.update(hot_key)
    for row in rng.sample(history, len(history) // 20):
        row["quantity"] += 0.5
    return write_tables(output_dir, **tables)
