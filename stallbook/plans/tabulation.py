"""Ingest raw files into the input tables used by the reports, audits and streams."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    lit,
    nullif,
    regexp_extract,
)

from stallbook.functions.text import cast_cell
from stallbook.operators.joins import matching
from stallbook.schemas import DATE, SALES_SCHEMA, TEXT, columns, conform_to_schema
from stallbook.session import run_concurrently
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources import feeds
from stallbook.sources.deliveries import delivery_epoch_day
from stallbook.sources.exports import (
    DecodedExports,
    get_latest_accepted_files,
    rejected,
    parse_typed_rows,
)
from stallbook.sources.inputs import INPUT_SCHEMAS, InputTables, new_edition
from stallbook.sources.scratch import ScratchFolder, resolve_output_folder


def write_input_tables(
    deliveries: DataFrame,
    sales: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> None:
    """Write one table per feed from all accepted files, plus the `sales` history and ``rejects`` tables.

    Each run writes a new version of the tables, which subsequent jobs on `output_dir` read.

    Files delivered on the same UTC day share a ``drop_date``. A sheet's ``snapshot_date`` is the date in its file
    name, falling back to its delivery date. If a feed has several sheets for one date, only the latest is kept.
    """
    spark = deliveries.sparkSession
    delivery_date = date_from_unix_date(delivery_epoch_day())
    date_columns = {
        "drop_date": delivery_date,
        "snapshot_date": coalesce("file_date", delivery_date),
    }

    def extract_extra_column(header: str) -> Column:
        return nullif(
            regexp_extract("other_columns", rf"(?:\A|\|){header}=([^|]*)", 1), lit("")
        )

    def write_feed_table(feed: feeds.Feed) -> None:
        schema = INPUT_SCHEMAS[feed.name]
        rows = parse_typed_rows(
            latest_snapshot_chunks if "snapshot_date" in schema.names else chunks,
            feed,
            "file_date",
            *date_columns,
        )
        if feed is feeds.SETTLEMENT:
            rows = rows.withColumn(
                "transaction_type", extract_extra_column("TRANSACTION_TYPE")
            )
            rows = rows.withColumn(
                "settlement_date",
                cast_cell(extract_extra_column("SETTLEMENT_DATE"), DATE),
            )
            schema = columns(schema, other_columns=TEXT)
        conform_to_schema(rows, schema).write.parquet(
            f"{version_dir}/{feed.name}.parquet"
        )

    with ScratchFolder(spark) as scratch, new_edition(spark, output_dir) as version_dir:
        exports = DecodedExports(deliveries, scratch, settings=settings)
        chunks = exports.accepted_chunks.withColumns(date_columns)
        files = exports.verdicts.withColumns(date_columns)
        latest_snapshot_chunks = matching(
            chunks, get_latest_accepted_files(files, "snapshot_date"), "file_path"
        )
        run_concurrently(
            spark,
            *[partial(write_feed_table, feed) for feed in feeds.ALL_FEEDS],
            lambda: conform_to_schema(sales, SALES_SCHEMA).write.parquet(
                f"{version_dir}/sales_history.parquet"
            ),
            lambda: rejected(exports.verdicts).write.parquet(
                f"{version_dir}/rejects.parquet"
            ),
        )


def tabulate_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse all files in the drop folder into input tables and return row counts by feed and date."""
    inputs = InputTables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    write_input_tables(inputs.drop_files, inputs.opening_sales, output_dir, settings)
    feed_date_dfs = []
    for feed in feeds.ALL_FEEDS:
        table = InputTables(spark, output_dir).table(feed.name)
        date_column = col(
            "drop_date" if "drop_date" in table.columns else "snapshot_date"
        )
        feed_date_dfs.append(
            table.select(lit(feed.name).alias("feed"), date_column.alias("dated"))
        )
    return (
        reduce(DataFrame.union, feed_date_dfs)
        .groupBy("feed", "dated")
        .agg(count("*").alias("row_count"))
    )
