"""Schemas for all input and stored tables, with schema validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Use exact decimals for money so that sums do not depend on partitioning.
MONEY = DecimalType(18, 4)
MONEY_TOTAL = DecimalType(28, 4)
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
BIGINT = LongType()
DOUBLE = DoubleType()


class SchemaError(ValueError):
    """Raised when a table does not match its expected schema."""


def columns(*base_schemas: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the columns given as keyword arguments."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in types.items()]
    )


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise `SchemaError` if `df` is missing any of the named columns."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise SchemaError(f"{table_name} lacks the columns {', '.join(missing)}")


def require_schema(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise `SchemaError` unless `df` has exactly the column names and types of `schema`, in any order."""
    actual = {field.simpleString() for field in df.schema}
    expected = {field.simpleString() for field in schema}
    if actual != expected:
        raise SchemaError(
            f"{table_name} differs from its declared columns: "
            f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )


def conform_to_schema(
    df: DataFrame, schema: StructType, table_name: str = "the table"
) -> DataFrame:
    """Reorder and cast columns to match `schema`. Extra columns are dropped; missing ones raise `SchemaError`."""
    require_columns(df, schema.names, table_name)
    return df.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins against it."""
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


# Export file schemas.

ACTIVITY_EXPORT = columns(
    operation_id=TEXT,
    date_created=TEXT,
    item_id=TEXT,
    reason=TEXT,
    external_reference=TEXT,
    sku=TEXT,
    status=TEXT,
    status_detail=TEXT,
    operation_type=TEXT,
    transaction_amount=MONEY,
    marketplace_fee=MONEY,
    shipping_cost=MONEY,
    coupon_fee=MONEY,
    net_received_amount=MONEY,
    payment_type=TEXT,
    amount_refunded=MONEY,
    order_id=TEXT,
    shipment_status=TEXT,
)
SETTLEMENT_EXPORT = columns(
    source_id=TEXT,
    external_reference=TEXT,
    order_id=TEXT,
    pack_id=TEXT,
    origin_date=TEXT,
    transaction_amount=MONEY,
    taxes_amount=MONEY,
    mkp_fee_amount=MONEY,
)
SALES_REPORT_EXPORT = columns(
    sale_no=TEXT,
    sale_date=TEXT,
    sale_status=TEXT,
    units=BIGINT,
    product_revenue=MONEY,
    shipping_revenue=MONEY,
    fees_and_taxes=MONEY,
    shipping_costs=MONEY,
    refunds=MONEY,
    total_amount=MONEY,
    sku=TEXT,
    item_id=TEXT,
    channel=TEXT,
    title=TEXT,
    variante=TEXT,
    unit_price=MONEY,
    listing_type=TEXT,
)
STOCK_HOME_SHEET = columns(
    sku=TEXT,
    listing_id=TEXT,
    provider=TEXT,
    title=TEXT,
    referencia=TEXT,
    detalle=TEXT,
    estado=TEXT,
    home_units=BIGINT,
)
STOCK_FULL_SHEET_SCHEMA = columns(ml_code=TEXT, listing_id=TEXT, full_units=BIGINT)
COST_SHEET_SCHEMA = columns(listing_id=TEXT, unit_cost=MONEY)

# Input table schemas: unioned exports with source metadata.

SETTLEMENT_TRANSACTION_SCHEMA = columns(
    SETTLEMENT_EXPORT, transaction_type=TEXT, settlement_date=DATE
)
_SOURCE_METADATA_SCHEMA = columns(source_file=TEXT, file_date=DATE, drop_date=DATE)
ACTIVITIES_SCHEMA = columns(
    ACTIVITY_EXPORT, columns(row_no=BIGINT), _SOURCE_METADATA_SCHEMA
)
SETTLEMENT = columns(SETTLEMENT_TRANSACTION_SCHEMA, _SOURCE_METADATA_SCHEMA)
SALES_REPORT_SCHEMA = columns(
    SALES_REPORT_EXPORT, columns(row_no=BIGINT), _SOURCE_METADATA_SCHEMA
)
STOCK_HOME_SCHEMA = columns(STOCK_HOME_SHEET, snapshot_date=DATE)
STOCK_FULL_SCHEMA = columns(STOCK_FULL_SHEET_SCHEMA, snapshot_date=DATE)
LISTING_COSTS_SCHEMA = columns(COST_SHEET_SCHEMA, snapshot_date=DATE)
DELIVERIES_SCHEMA = columns(
    file_id=BIGINT, file_path=TEXT, modified_at=TIMESTAMP, content=BinaryType()
)

# Warehouse table schemas.

_ORDER_ATTRIBUTES_SCHEMA = columns(
    date_created=DATE,
    item_id=TEXT,
    reason=TEXT,
    external_reference=TEXT,
    sku=TEXT,
    operation_id=TEXT,
    status=TEXT,
    status_detail=TEXT,
    operation_type=TEXT,
)
SALES_SCHEMA = columns(
    _ORDER_ATTRIBUTES_SCHEMA,
    transaction_amount=MONEY,
    sale_amount=MONEY,
    marketplace_fee=MONEY,
    shipping_cost_by_seller=MONEY,
    shipping_cost_by_customer=MONEY,
    coupon_fee=MONEY,
    taxes_amount=MONEY,
    net_received_amount=MONEY,
    payment_type=TEXT,
    amount_refunded=MONEY,
    order_id=TEXT,
    shipment_status=TEXT,
    time_created=TEXT,
    file_date=DATE,
    quantity=DOUBLE,
    marketplace=TEXT,
    pack_id=TEXT,
    product_cost=MONEY,
)
LEDGER_SCHEMA = columns(
    _ORDER_ATTRIBUTES_SCHEMA,
    amount=MONEY,
    payment_type=TEXT,
    order_id=TEXT,
    shipment_status=TEXT,
    time_created=TEXT,
    file_date=DATE,
    quantity=DOUBLE,
    transaction_type=TEXT,
    marketplace=TEXT,
    pack_id=TEXT,
)
CANCELLED_SCHEMA = columns(
    _ORDER_ATTRIBUTES_SCHEMA,
    sale_amount=MONEY,
    marketplace_fee=MONEY,
    shipping_cost_by_seller=MONEY,
    coupon_fee=MONEY,
    net_received_amount=MONEY,
    payment_type=TEXT,
    amount_refunded=MONEY,
    order_id=TEXT,
    shipment_status=TEXT,
    time_created=TEXT,
    file_date=DATE,
    source_id=TEXT,
    transaction_amount=MONEY,
    taxes_amount=MONEY,
    pack_id=TEXT,
    shipping_cost_by_customer=MONEY,
)
INVENTORY_SCHEMA = columns(
    STOCK_HOME_SHEET,
    full_units=BIGINT,
    total_units=BIGINT,
    units_sold=DOUBLE,
    date_last_sale=DATE,
    start_date_range=DATE,
    daily_avg=DOUBLE,
    days_of_inv=DOUBLE,
    inv_60_days=DOUBLE,
    sales_until_arrival=DOUBLE,
    units_avl_lt=DOUBLE,
    suggested_order=DOUBLE,
    inventory_time_group=TEXT,
)
REJECTS_SCHEMA = columns(file_path=TEXT, feed=TEXT, verdict=TEXT, detail=TEXT)
