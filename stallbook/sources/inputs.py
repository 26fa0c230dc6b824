"""Read the input tables, each stored as a Parquet file or folder named ``<name>.parquet``."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stallbook import schemas
from stallbook.sources.filesystem import HadoopFolder, escape_glob

INPUT_SCHEMAS = {
    "activities": schemas.ACTIVITIES_SCHEMA,
    "settlement": schemas.SETTLEMENT,
    "sales_report": schemas.SALES_REPORT_SCHEMA,
    "stock_home": schemas.STOCK_HOME_SCHEMA,
    "stock_full": schemas.STOCK_FULL_SCHEMA,
    "listing_costs": schemas.LISTING_COSTS_SCHEMA,
    "sales_history": schemas.SALES_SCHEMA,
    "ledger_history": schemas.LEDGER_SCHEMA,
    "cancelled_history": schemas.CANCELLED_SCHEMA,
    "drop_files": schemas.DELIVERIES_SCHEMA,
    "history_files": schemas.DELIVERIES_SCHEMA,
}

# By default, a stream ignores files a week older than the latest it has seen. Late exports must still be processed.
_UNLIMITED_FILE_AGE = "1000000d"
_VERSION_COMPLETE_MARKER = "_COMPLETE"


class InputTables:
    """Input tables in a folder, or in its latest complete version (see `new_edition`).

    Each table is read and validated on first access.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        version_markers = HadoopFolder(spark, folder).glob(
            f"edition=*/{_VERSION_COMPLETE_MARKER}"
        )
        self.folder = (
            f"{folder}/{version_markers[-1].split('/')[0]}"
            if version_markers
            else folder
        )

    @cached_property
    def activities(self) -> DataFrame:
        """Payment and shipping operations, as reported in each export."""
        return self.table("activities")

    @cached_property
    def settlement(self) -> DataFrame:
        """Settlement transactions, as reported in each export. Keeps any ``other_columns`` to distinguish them."""
        df = self._open("settlement")
        extra_cols = (
            {"other_columns": schemas.TEXT} if "other_columns" in df.columns else {}
        )
        return schemas.conform_to_schema(
            df, schemas.columns(schemas.SETTLEMENT, **extra_cols), "settlement"
        )

    @cached_property
    def sales_report(self) -> DataFrame:
        """Orders and packs, as reported in each export."""
        return self.table("sales_report")

    @cached_property
    def stock_home(self) -> DataFrame:
        """Snapshots of the seller's own stock sheet."""
        return self.table("stock_home")

    @cached_property
    def stock_full(self) -> DataFrame:
        """Snapshots of the stock in the marketplace's fulfilment warehouse."""
        return self.table("stock_full")

    @cached_property
    def listing_costs(self) -> DataFrame:
        """Snapshots of the cost sheet."""
        return self.table("listing_costs")

    @cached_property
    def drop_files(self) -> DataFrame:
        """Raw files delivered to the drop folder."""
        return self.table("drop_files")

    @cached_property
    def sales_history(self) -> DataFrame:
        """Previously booked order lines."""
        return self._stored("sales_history")

    @cached_property
    def ledger_history(self) -> DataFrame:
        """Ledger entries that accompany the sales history."""
        return self._stored("ledger_history")

    @cached_property
    def cancelled_history(self) -> DataFrame:
        """Failed payments that accompany the sales history."""
        return self._stored("cancelled_history")

    @property
    def opening_sales(self) -> DataFrame:
        """The initial order lines: the sales history, or an empty DataFrame if that table does not exist."""
        return (
            self.sales_history
            if self.has("sales_history")
            else schemas.create_empty_df(self.spark, schemas.SALES_SCHEMA)
        )

    def has(self, *names: str) -> bool:
        """Return whether all the named tables exist."""
        return all(
            HadoopFolder(self.spark, self._path(name)).exists() for name in names
        )

    def stream(self, name: str, whole_drops: bool = False) -> DataFrame:
        """Read the named table as a stream that ingests each file once.

        Micro-batches are capped at 1 GiB per core to limit the work lost on failure. With `whole_drops`, all
        pending files go into one micro-batch instead, since a single drop may span several files.
        """
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name]).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        if not whole_drops:
            reader = reader.option(
                "maxBytesPerTrigger", self.spark.sparkContext.defaultParallelism * 2**30
            )
        # Braces turn the path into a glob, so the file source accepts a single file as well as a folder.
        return reader.parquet(f"{escape_glob(self.folder)}/{{{name}.parquet}}")

    def table(self, name: str) -> DataFrame:
        """Read the named table and conform it to its declared schema."""
        return schemas.conform_to_schema(self._open(name), INPUT_SCHEMAS[name], name)

    def _stored(self, name: str) -> DataFrame:
        """Read a history table, which must have exactly the declared columns."""
        df = self._open(name)
        schemas.require_schema(df, INPUT_SCHEMAS[name], name)
        return df.selectExpr(*INPUT_SCHEMAS[name].names)

    def _open(self, name: str) -> DataFrame:
        if not self.has(name):
            raise FileNotFoundError(
                f"This job needs the table {name}, which is not at {self._path(name)}"
            )
        return self.spark.read.parquet(escape_glob(self._path(name)))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


@contextmanager
def new_edition(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a subfolder for a new version of all tables in `folder`, and commit it if the block succeeds."""
    parent = HadoopFolder(spark, folder)
    latest_version = max(
        (int(name.removeprefix("edition=")) for name in parent.glob("edition=*")),
        default=0,
    )
    version_folder = f"edition={latest_version + 1:08d}"
    yield f"{folder}/{version_folder}"
    parent.touch(f"{version_folder}/{_VERSION_COMPLETE_MARKER}")
