"""Import accounting tables from Excel workbooks and export tables for use in spreadsheets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    floor,
    format_string,
    isnull,
    lit,
    make_dt_interval,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from stallbook.functions.dates import SECONDS_PER_DAY, format_time_of_day
from stallbook.functions.text import cast_cell
from stallbook.operators.joins import unmatched
from stallbook.operators.order_lines import CHRONOLOGICAL_ORDER, PAYMENT_AMOUNTS
from stallbook.schemas import DATE, SALES_SCHEMA, TEXT, SchemaError, conform_to_schema
from stallbook.sources.decoding import decode
from stallbook.sources.deliveries import last_deliveries, with_content
from stallbook.sources.exports import (
    map_cells_to_columns,
    validate_files,
    rejected,
    parse_typed_rows,
)
from stallbook.sources.feeds import STOCK_HOME, Feed
from stallbook.sources.filesystem import escape_glob
from stallbook.sources.scratch import ScratchFolder, materialize

# Maps column names to the headers used in sellers' workbooks. Unlisted columns keep their names.
_WORKBOOK_HEADERS = {
    **dict(zip(STOCK_HOME.schema.names, STOCK_HOME.headers)),
    "sku": "SKU",
    "source_id": "SOURCE_ID",
    "full_units": "Stock total almacenado",
    "total_units": "Total",
    "inv_60_days": "60_days_inv",
}
# Columns that must be non-null in every order line.
_REQUIRED_COLUMNS = (
    *CHRONOLOGICAL_ORDER,
    "operation_id",
    *PAYMENT_AMOUNTS,
    "quantity",
    "marketplace",
)
_NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?\z"
_TIME_PATTERN = r"\A([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
# Excel serial date range for the years 1 to 9999.
_FIRST_DAY, _LAST_DAY = -693_593, 2_958_465


def build_workbook_feed(schema: StructType) -> Feed:
    """Build the feed definition for a workbook containing a table with the given schema."""
    return Feed(
        "workbook",
        "",
        ".xlsx",
        schema,
        tuple(_WORKBOOK_HEADERS.get(name, name) for name in schema.names),
    )


def read_workbook(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a seller's existing sales or cancelled table from a workbook for the initial load."""
    feed = build_workbook_feed(schema)
    files = (
        spark.read.format("binaryFile")
        .load(escape_glob(path))
        .withColumnRenamed("path", "file_path")
    )
    chunks = materialize(_decode_workbooks(files, feed))
    if rejection := rejected(validate_files(chunks, [feed])).first():
        raise SchemaError(
            f"{rejection.file_path} cannot be imported ({rejection.verdict}: {rejection.detail})"
        )
    time_created = coalesce(_parse_time_cell(col("time_created")), "time_created")
    return conform_to_schema(
        parse_typed_rows(chunks, feed).withColumn("time_created", time_created), schema
    )


def read_sales_workbooks(
    deliveries: DataFrame, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame]:
    """Return order lines (with ``source_file`` and ``row_no``) and rejects from each workbook's latest version.

    A workbook that is unreadable or missing a column is rejected in full. Rows missing a required value are
    rejected individually. Malformed dates, times and numbers are treated as missing.
    """
    feed = build_workbook_feed(SALES_SCHEMA)
    files = with_content(
        scratch.materialize(last_deliveries(deliveries.drop("content"))), deliveries
    )
    chunks = scratch.materialize(_decode_workbooks(files, feed))
    rejected_files = scratch.materialize(rejected(validate_files(chunks, [feed])))
    raw_df = map_cells_to_columns(unmatched(chunks, rejected_files, "file_path"), feed)
    typed_df = scratch.materialize(
        raw_df.select(*map(_cast_strict, SALES_SCHEMA), "source_file", "row_no")
    )

    missing_cols = concat_ws(
        ", ", *[when(isnull(name), name) for name in _REQUIRED_COLUMNS]
    )
    detail = format_string("row %d lacks %s", "row_no", missing_cols)
    rejected_rows = typed_df.where(missing_cols != "").select(
        "source_file", lit(feed.name), lit("incomplete_row"), detail
    )
    return typed_df.dropna(subset=list(_REQUIRED_COLUMNS)), rejected_files.union(
        rejected_rows
    )


def _decode_workbooks(files: DataFrame, feed: Feed) -> DataFrame:
    """Decode workbooks, renaming the legacy ``cost`` header to ``product_cost`` if the latter is missing."""
    files = files.withColumns(
        {"feed": lit(feed.name), "file_date": lit(None).cast(DATE)}
    )
    is_legacy = array_position("header", "product_cost") == 0
    header = transform(
        "header",
        lambda text: when((text == "cost") & is_legacy, "product_cost").otherwise(text),
    )
    return decode(files, {feed.name: feed.header_rule}).withColumn("header", header)


def _cast_strict(field: StructField) -> Column:
    cell = col(field.name)
    if field.dataType == TEXT:
        return (_parse_time_cell(cell) if field.name == "time_created" else cell).alias(
            field.name
        )
    number = when(cell.rlike(_NUMBER_PATTERN), cell)
    if field.dataType == DATE:
        serial_date = number.try_cast("double")
        number = when(
            (serial_date >= _FIRST_DAY) & (serial_date < _LAST_DAY + 1),
            floor(serial_date).cast(TEXT),
        )
    return cast_cell(number, field.dataType).alias(field.name)


def _parse_time_cell(cell: Column) -> Column:
    """Parse ``HH:mm:ss`` text or a time-formatted cell, which Excel stores as a fraction of a day."""
    day_fraction = when(cell.rlike(_NUMBER_PATTERN), cell).try_cast("double")
    seconds = F.round(day_fraction * SECONDS_PER_DAY)
    formatted = format_time_of_day(
        lit("1970-01-01").cast("timestamp_ntz") + make_dt_interval(secs=seconds)
    )
    return when(cell.rlike(_TIME_PATTERN), cell).when(
        (day_fraction >= 0) & (seconds < SECONDS_PER_DAY), formatted
    )


def with_workbook_headers(df: DataFrame) -> DataFrame:
    """Drop ``drop_date`` and rename columns to their workbook headers so that existing dashboards keep working."""
    return df.drop("drop_date").withColumnsRenamed(_WORKBOOK_HEADERS)


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new folder of CSV files, one per task, in the same dialect as the payment exports."""
    writer = df.write.options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.csv(path, header=True, sep=";", escape='"')
