"""Parse deliveries into typed rows. An invalid file is rejected in full, with a reason, and the rest still load."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    sort_array,
    struct,
    transform,
    when,
)

from stallbook.functions.dates import date_key, is_malformed_moment
from stallbook.functions.text import cast_cell
from stallbook.operators.activities import find_exports_with_invalid_timestamps
from stallbook.operators.calendar import collect_distinct_dates
from stallbook.operators.checkouts import not_yet_booked
from stallbook.operators.joins import lookup, matching, unmatched
from stallbook.operators.repeats import get_latest_per_key
from stallbook.schemas import DELIVERIES_SCHEMA, REJECTS_SCHEMA, TEXT, columns
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources.decoding import decode
from stallbook.sources.deliveries import (
    DELIVERY_KEY,
    lookup_by_feed,
    last_deliveries,
    filter_new_deliveries,
    filter_by_delivery_days,
    route_to_feeds,
    with_content,
)
from stallbook.sources.feeds import ACTIVITIES, ALL_FEEDS, DATED_FEEDS, Feed
from stallbook.sources.scratch import ScratchFolder
from stallbook.sources.tables import Table

ARCHIVE_SCHEMA = columns(DELIVERIES_SCHEMA, feed=TEXT, date_key=TEXT)

_TIMESTAMP_HEADER = ACTIVITIES.headers[ACTIVITIES.schema.names.index("date_created")]
# Sort order used to pick the latest stock or cost snapshot.
_SNAPSHOT_ORDER = ("file_date", "modified_at", "file_path")


def is_in_feeds(feeds: Sequence[Feed]) -> Column:
    """Return true for rows that belong to one of `feeds`."""
    return col("feed").isin([feed.name for feed in feeds])


def column_positions(feed: Feed) -> Column:
    """Return the zero-based index of each schema column in a file's ``header``, or -1 if it is missing."""
    return transform(lit(list(feed.headers)), _header_position)


def map_cells_to_columns(
    chunks: DataFrame, feed: Feed, *passthrough_cols: str
) -> DataFrame:
    """Map a feed's decoded cells to its schema columns as strings.

    The result also includes ``row_no``, ``source_file`` and `passthrough_cols`. Columns are matched by header in
    each file. Missing columns are null, and duplicate headers resolve to the first occurrence.
    """
    indexed_df = chunks.where(is_in_feeds([feed])).withColumn(
        "places", column_positions(feed)
    )
    cell_cols = [
        expr(f"get(cells, places[{index}]) AS {name}")
        for index, name in enumerate(feed.schema.names)
    ]
    if feed.keeps_other_columns:
        indexed_headers = transform(
            "header",
            lambda text, index: struct(text.alias("text"), index.alias("place")),
        )
        extra_headers = F.filter(
            indexed_headers, lambda column: ~array_contains("places", column["place"])
        )
        indexed_df = indexed_df.withColumn("others", sort_array(extra_headers))
        pairs = transform(
            "others",
            lambda extra: concat(extra["text"], lit("="), get("cells", extra["place"])),
        )
        cell_cols.append(array_join(pairs, "|").alias("other_columns"))
    records_df = indexed_df.select("*", inline("records"))
    return records_df.select(
        *cell_cols, "row_no", col("file_path").alias("source_file"), *passthrough_cols
    )


def parse_typed_rows(
    chunks: DataFrame, feed: Feed, *passthrough_cols: str
) -> DataFrame:
    """Apply `map_cells_to_columns` and cast the columns to their schema types."""
    casts = {
        field.name: cast_cell(col(field.name), field.dataType)
        for field in feed.schema
        if field.dataType != TEXT
    }
    return map_cells_to_columns(chunks, feed, *passthrough_cols).withColumns(casts)


def validate_files(chunks: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS) -> DataFrame:
    """Return one row per decoded file with its ``verdict``, rejection ``detail``, header and ``row_count``."""
    agg_cols = ("header_row", "header", "error", "bad_timestamp")
    timestamps = transform(
        "records", lambda record: get(record["cells"], col("timestamp_place"))
    )
    bad_timestamp = when(
        is_in_feeds([ACTIVITIES]), array_min(F.filter(timestamps, is_malformed_moment))
    )
    files = (
        chunks.withColumn("timestamp_place", _header_position(_TIMESTAMP_HEADER))
        .withColumns(
            {"bad_timestamp": bad_timestamp, "row_count": array_size("records")}
        )
        .groupBy(
            *[name for name in chunks.columns if name not in (*agg_cols, "records")]
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            *[F.min(name).alias(name) for name in agg_cols],
        )
    )
    required_headers = lookup_by_feed(
        lambda feed: lit(feed.required_headers).cast("array<string>"), feeds
    )
    checks = {
        "bad_name": when(_is_missing_file_date(), "no export date in the name"),
        "unreadable": col("error"),
        "missing_column": nullif(
            array_join(array_except(required_headers, "header"), ", "), lit("")
        ),
        "bad_timestamp": col("bad_timestamp"),
    }
    verdict = coalesce(
        *[when(detail.isNotNull(), name) for name, detail in checks.items()],
        lit("accepted"),
    )
    validated_df = files.withColumns(
        {"verdict": verdict, "detail": coalesce(*checks.values())}
    )
    return validated_df.drop("error", "bad_timestamp")


class DecodedExports:
    """Delivered files for the given feeds, decoded once and reused by every table derived from them.

    A delivery is skipped if `consumed` contains it or a later delivery with the same path. If `sales` is given, an
    invalid timestamp in a checkout already booked there does not cause the file to be rejected.
    """

    def __init__(
        self,
        deliveries: DataFrame,
        scratch: ScratchFolder,
        feeds: Sequence[Feed] = ALL_FEEDS,
        settings: Settings = DEFAULTS,
        consumed: DataFrame | None = None,
        sales: DataFrame | None = None,
    ):
        self._deliveries = route_to_feeds(deliveries, feeds, settings).where(
            isnotnull("feed")
        )
        self._scratch = scratch
        self._feeds = feeds
        self._settings = settings
        self._sales = sales
        files = last_deliveries(self._deliveries.drop("content"))
        if consumed is None or consumed.isEmpty():
            self._files = scratch.materialize(files)
        else:
            self._files = scratch.materialize(filter_new_deliveries(files, consumed))
            self._deliveries = filter_by_delivery_days(self._deliveries, self._files)

    def inspect(self) -> DataFrame:
        """Validate the files in a single pass without materializing their rows, for jobs that only need verdicts."""
        return validate_files(self._decode(), self._feeds)

    @cached_property
    def verdicts(self) -> DataFrame:
        """The validation result for each file."""
        verdicts = validate_files(self._chunks, self._feeds)
        return self._scratch.materialize(
            verdicts if self._sales is None else self._excuse_booked_rows(verdicts)
        )

    @cached_property
    def newest_files(self) -> dict[str, Row]:
        """The latest accepted file for each feed that has one, keyed by feed name."""
        return get_latest_file_by_feed(self.verdicts)

    @cached_property
    def accepted_chunks(self) -> DataFrame:
        """The decoded chunks of accepted files. Few files are rejected, so the anti join rarely needs a shuffle."""
        return lookup(self._chunks, rejected(self.verdicts), "file_path", "left_anti")

    def missing(self, feeds: Sequence[Feed]) -> list[str]:
        """Return the names of the `feeds` that have no accepted file."""
        return [feed.name for feed in feeds if feed.name not in self.newest_files]

    def rows(self, feed: Feed) -> DataFrame:
        """Return typed rows from a feed's accepted files, with ``row_no``, ``source_file`` and ``file_date``."""
        return parse_typed_rows(self.accepted_chunks, feed, "file_date")

    def snapshot(self, feed: Feed) -> DataFrame:
        """Return `rows` for the latest accepted file only. The feed must have an accepted file; see `missing`."""
        is_latest_file = col("file_path") == self.newest_files[feed.name].file_path
        return parse_typed_rows(self._chunks.where(is_latest_file), feed, "file_date")

    def archive(self, verdicts: DataFrame, table: Table) -> Table:
        """Archive the accepted exports in `verdicts`. See `archive_files`."""
        return archive_files(verdicts, self._deliveries, table)

    @cached_property
    def _chunks(self) -> DataFrame:
        return self._scratch.materialize(
            self._decode(), partition_by="feed" if len(self._feeds) > 1 else None
        )

    def _excuse_booked_rows(self, verdicts: DataFrame) -> DataFrame:
        """Accept payment exports whose invalid timestamps all belong to already booked checkouts."""
        rows = map_cells_to_columns(self._chunks, ACTIVITIES).select(
            "source_file", "external_reference", "date_created"
        )
        malformed_df = self._scratch.materialize(
            rows.where(is_malformed_moment("date_created"))
        )
        invalid_files = find_exports_with_invalid_timestamps(
            not_yet_booked(malformed_df, self._sales, self._settings)
        )
        flagged_df = verdicts.join(
            invalid_files.select("file_path", lit(True).alias("still_bad")),
            "file_path",
            "left",
        )
        is_exempt = (col("verdict") == "bad_timestamp") & isnull("still_bad")
        return flagged_df.withColumn(
            "verdict", when(is_exempt, "accepted").otherwise(col("verdict"))
        ).drop("still_bad")

    def _decode(self) -> DataFrame:
        # Skip decoding files that will be rejected for an invalid name.
        content = when(~_is_missing_file_date(), col("content"))
        files = with_content(self._files, self._deliveries).withColumn(
            "content", content
        )
        return decode(files, {feed.name: feed.header_rule for feed in self._feeds})


def accepted(verdicts: DataFrame) -> DataFrame:
    """Return the files that passed validation."""
    return verdicts.where(col("verdict") == "accepted")


def rejected(verdicts: DataFrame) -> DataFrame:
    """Return the files that failed validation, in the rejects table schema."""
    return verdicts.where(col("verdict") != "accepted").select(*REJECTS_SCHEMA.names)


def get_latest_accepted_files(verdicts: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest accepted file per feed and optional `group_cols`. Rejected files are ignored."""
    return get_latest_per_key(
        accepted(verdicts), ["feed", *group_cols], _SNAPSHOT_ORDER
    )


def get_latest_file_by_feed(verdicts: DataFrame) -> dict[str, Row]:
    """Return the export date, delivery time and path of each feed's latest accepted file."""
    return dict(
        accepted(verdicts)
        .groupBy("feed")
        .agg(F.max(struct(*_SNAPSHOT_ORDER)))
        .collect()
    )


def archive_files(verdicts: DataFrame, deliveries: DataFrame, table: Table) -> Table:
    """Archive the raw bytes of accepted dated exports, partitioned by export date."""
    keyed_df = verdicts.select(
        *DELIVERY_KEY, "feed", "verdict", date_key("file_date").alias("date_key")
    )
    return upsert_file_rows(
        table, with_content(accepted(keyed_df), deliveries), keyed_df, "file_path"
    )


def upsert_file_rows(
    table: Table, rows: DataFrame, files: DataFrame, path_col: str
) -> Table:
    """Upsert `rows` into a date-partitioned table, replacing all existing rows from `files`.

    New files are appended. A partition is rewritten only if it contains an earlier copy of one of the files.
    """
    rows = rows.select(*table.schema.names)
    rewrite_dates = []
    date_col = table.filed_by
    if table.exists():
        paths_df = files.withColumnRenamed("file_path", path_col)
        existing_df = table.read().where(
            col(date_col).isin(collect_distinct_dates(files, date_col))
        )
        rewrite_dates = collect_distinct_dates(
            matching(
                existing_df.select(date_col, path_col).distinct(), paths_df, path_col
            ),
            date_col,
        )
        rows = rows.unionByName(
            unmatched(
                existing_df.where(col(date_col).isin(rewrite_dates)), paths_df, path_col
            )
        )
    return table.replace_dates(rows.hint("rebalance", date_col), rewrite_dates)


def _header_position(header: Column | str) -> Column:
    return (array_position("header", header) - 1).cast("int")


def _is_missing_file_date() -> Column:
    return is_in_feeds(DATED_FEEDS) & isnull("file_date")
