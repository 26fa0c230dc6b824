"""Skew-resistant joins for data in which one key accounts for a large share of the rows.

Every join here uses a hash of the join key as its leading key. Spark sorts hashes far faster than identifiers with
a common prefix. It also makes both sides read directly from a shuffle, which adaptive query execution (AQE) needs
in order to split a skewed partition. Keys detected by `hot_keys` are additionally salted. Whether a table is
broadcast depends on its size and Spark's broadcast threshold.

Wide rows need not be shuffled for each join. Once they have a partition key (`PLACE`), lookup tables are
co-partitioned with them, so one shuffle serves all those lookups and any grouping that includes the partition key.
"""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from stallbook.session import is_broadcastable

Keys = str | Sequence[str]
# Key hashes, as returned by `hot_keys`.
HotKeys = Sequence[int]

# Partition key column that keeps rows co-located across steps.
PLACE = "_place"
# A task with a few hundred MB of memory can sort and group this many wide rows.
ROWS_PER_TASK = 100_000
# A key with more rows than this is worth salting across `_NUM_SALTS` tasks.
HOT_KEY_ROWS = 10_000
_NUM_SALTS = 256
# Hot key detection is split across this many tasks. Each keeps a small sketch and reports its most frequent keys.
_SEARCHES = 64
_COUNTERS_PER_SEARCH = 96
_CANDIDATES_PER_SEARCH = 8


class PartitionedRows(NamedTuple):
    """Materialized rows with a `PLACE` column, and their partition count from `estimate_num_partitions`."""

    rows: DataFrame
    tasks: int | None

    def with_columns(self, columns: dict[str, Column]) -> Self:
        """Add or replace lookup key columns, keeping the same partitioning."""
        return self._replace(rows=self.rows.withColumns(columns))

    def where(self, condition: Column) -> Self:
        """Restrict lookups to rows that satisfy `condition`, keeping the same partitioning."""
        return self._replace(rows=self.rows.where(condition))


def to_key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def hot_keys(
    rows: DataFrame, *keys: Keys, more_rows_than: int = HOT_KEY_ROWS
) -> HotKeys:
    """Return the hashes of up to 512 of the most frequent values of any of `keys`.

    Uses fixed-size sketches in a single pass. A table small enough to broadcast has no hot keys.
    """
    if is_broadcastable(rows):
        return []
    hashes = rows.select(
        explode(array(*[expr(_hash_keys_sql(key)) for key in keys])).alias("hash")
    )
    top_k = expr(
        f"approx_top_k(hash, {_CANDIDATES_PER_SEARCH}, {_COUNTERS_PER_SEARCH})"
    )
    buckets = (
        hashes.groupBy(pmod("hash", lit(_SEARCHES)))
        .agg(top_k.alias("leaders"))
        .collect()
    )
    return sorted(
        key_hash
        for bucket in buckets
        for key_hash, count in bucket.leaders
        if count > more_rows_than
    )


def is_hot_key(on: Keys, hot: HotKeys) -> Column:
    """Return a predicate matching rows whose key was detected by `hot_keys`."""
    hashes = ", ".join(f"{key_hash}L" for key_hash in hot)
    return expr(f"{_hash_keys_sql(on)} IN ({hashes})")


def with_partition_key(
    rows: DataFrame, on: Keys, hot: HotKeys = (), salt_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Add the partition key column `PLACE`, salting `hot` keys with a hash of `salt_by`."""
    return rows.withColumn(PLACE, _place(on, hot, salt_by))


def replicate_across_salts(table: DataFrame, on: Keys, hot: HotKeys = ()) -> DataFrame:
    """Replicate each row for every partition key that `with_partition_key` can assign to its join key."""
    if not hot:
        return with_partition_key(table, on)
    replicated = table.withColumn(PLACE, explode(_build_salt_array(on, hot)))
    return replicated.withColumn(PLACE, expr(_hash_keys_sql(on)).bitwiseXOR(col(PLACE)))


def get_partition_key_columns(rows: DataFrame) -> list[str]:
    """Return `[PLACE]` if the column is present, otherwise an empty list."""
    return [PLACE] if PLACE in rows.columns else []


def estimate_num_partitions(*tables: DataFrame) -> int | None:
    """Estimate the partition count needed to avoid spilling, or return None if Spark's default is sufficient.

    AQE sizes partitions by compressed bytes, but sorting and grouping need several times that much memory.
    """
    spark = tables[0].sparkSession
    required = ceil(
        sum(table.count() for table in tables if not is_broadcastable(table))
        / ROWS_PER_TASK
    )
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    initial = int(
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        or configured
    )
    if required <= min(initial, spark.sparkContext.defaultParallelism):
        return None
    # A join would reshuffle the rows if its other side had more partitions.
    return max(required, configured, initial)


def shuffle_by_partition_key(rows: DataFrame, num_partitions: int | None) -> DataFrame:
    """Repartition by `PLACE`. Tables must use the same `num_partitions` to be co-partitioned."""
    return (
        rows.repartition(num_partitions, PLACE)
        if num_partitions
        else rows.repartition(PLACE)
    )


def repartition_by_salted_key(
    rows: DataFrame,
    on: Keys,
    num_partitions: int | None,
    hot: HotKeys = (),
    salt_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Repartition as `with_partition_key` followed by `shuffle_by_partition_key` would.

    Hashes do not compress, so the partition key column is added only after the shuffle.
    """
    key_hash = _place(on, hot, salt_by)
    return (
        rows.repartition(num_partitions, key_hash)
        if num_partitions
        else rows.repartition(key_hash)
    ).withColumn(PLACE, key_hash)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    match_nulls: bool = True,
    hot: HotKeys = (),
    only: Column | None = None,
) -> DataFrame:
    """Join `table` to `rows` on columns of the same name. `how` is inner, left, left_semi or left_anti.

    `hot` keys are salted in `rows`, and the matching rows of `table` are replicated for each salt.
    If both sides have a `PLACE` column, it must also match and is retained. `only` is an extra join condition.
    """
    keys = to_key_list(on)
    equality_op = "<=>" if match_nulls else "="
    key_aliases = {key: f"_offered_{key}" for key in keys}
    table = table.withColumnsRenamed(key_aliases)
    keys_match = expr(
        " AND ".join(f"{key} {equality_op} {name}" for key, name in key_aliases.items())
    )
    if only is not None:
        keys_match &= only
    if get_partition_key_columns(rows) and get_partition_key_columns(table):
        # Hide the key comparison from the planner, which would reshuffle both sides by any equi-join keys it finds.
        join_condition = (col(PLACE) == col("_offered_at")) & greatest(
            keys_match, lit(False)
        )
        joined = rows.join(
            table.withColumnRenamed(PLACE, "_offered_at"), join_condition, how
        )
        return joined.drop("_offered_at", *key_aliases.values())
    # Equal values have equal hashes only if they have the same type.
    table_keys = [
        f"CAST({name} AS {rows.schema[key].dataType.simpleString()})"
        for key, name in key_aliases.items()
    ]
    left_hash = expr(_hash_keys_sql(keys))
    right_hash = expr(_hash_keys_sql(table_keys))
    if hot:
        table = table.withColumn("_copy", explode(_build_salt_array(table_keys, hot)))
        left_hash = left_hash.bitwiseXOR(coalesce(_salt(rows, keys, hot), lit(0)))
        right_hash = right_hash.bitwiseXOR(col("_copy"))
    # A separate column stops Spark from mistaking the hash for the partitioning of an earlier lookup on the same key.
    joined = rows.withColumn("_asked", left_hash).join(
        table, (col("_asked") == right_hash) & keys_match, how
    )
    return joined.drop("_asked", "_copy", *key_aliases.values())


def spread_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    match_nulls: bool = True,
) -> DataFrame:
    """Run a `lookup` that detects and salts hot keys. Materialize `rows` first, as its keys are scanned twice."""
    return lookup(rows, table, on, how, match_nulls, hot_keys(rows, on))


def matching(
    rows: DataFrame, table: DataFrame, on: Keys, match_nulls: bool = True
) -> DataFrame:
    """Return the rows whose key exists in `table` (left semi join)."""
    return lookup(
        rows, table.select(*to_key_list(on)).distinct(), on, "left_semi", match_nulls
    )


def unmatched(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    match_nulls: bool = True,
    hot: HotKeys = (),
) -> DataFrame:
    """Return the rows whose key does not exist in `table` (left anti join)."""
    return lookup(
        rows,
        table.select(*to_key_list(on)).distinct(),
        on,
        "left_anti",
        match_nulls,
        hot,
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    hot_in_table: HotKeys,
    match_nulls: bool = True,
    hot: HotKeys = (),
    only: Column | None = None,
) -> DataFrame:
    """Run a left `lookup` against a skewed right side, which Spark cannot split on its own.

    Keys in `hot_in_table` are salted in `table`, and each left row with such a key is replicated for all of that
    key's salts.
    """
    if not hot_in_table:
        return lookup(rows, table, on, match_nulls=match_nulls, hot=hot, only=only)
    keys = to_key_list(on)
    salted = (table if match_nulls else table.dropna(subset=keys)).withColumn(
        "_salt", _salt(table, keys, hot_in_table)
    )
    # Safe to broadcast: at most one row per hot key and salt.
    salts = broadcast(
        salted.where(is_hot_key(keys, hot_in_table)).select(*keys, "_salt").distinct()
    )
    return lookup(
        lookup(rows, salts, keys, only=only),
        salted,
        [*keys, "_salt"],
        hot=hot,
        only=only,
    ).drop("_salt")


def lookup_in_place(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    places: PartitionedRows | None,
    match_nulls: bool = True,
    hot: HotKeys = (),
    hot_in_table: HotKeys = (),
    only: Column | None = None,
) -> DataFrame:
    """Run a left `lookup` that preserves the partitioning in `places`, shuffling only the left keys to fetch matches.

    Each row is compared with every row fetched for its partition key, so rows that share a partition key should
    share their `on` values. Falls back to `salted_lookup` if there is no partitioning or `table` has hot keys.
    """
    if places is None or not get_partition_key_columns(rows) or hot_in_table:
        return salted_lookup(rows, table, on, hot_in_table, match_nulls, hot, only)
    if is_broadcastable(table):
        return lookup(rows, broadcast(table), on, match_nulls=match_nulls, only=only)
    lookup_keys = places.rows.select(col(PLACE).alias("_wanted_at"), *to_key_list(on))
    distinct_keys = repartition_by_salted_key(
        lookup_keys, on, places.tasks, hot, ["_wanted_at"]
    ).distinct()
    matches = lookup(
        distinct_keys, replicate_across_salts(table, on, hot), on, "inner", match_nulls
    )
    rekeyed_matches = matches.drop(PLACE).withColumnRenamed("_wanted_at", PLACE)
    return lookup(rows, rekeyed_matches, on, match_nulls=match_nulls, only=only)


def _hash_keys_sql(keys: Keys) -> str:
    return f"xxhash64({', '.join(to_key_list(keys))})"


def _place(keys: Keys, hot: HotKeys, salt_by: Sequence[Column | str]) -> Column:
    key_hash = expr(_hash_keys_sql(keys))
    if hot:
        key_hash = key_hash.bitwiseXOR(
            when(
                is_hot_key(keys, hot), pmod(xxhash64(*salt_by), lit(_NUM_SALTS))
            ).otherwise(0)
        )
    return key_hash


def _build_salt_array(keys: Keys, hot: HotKeys) -> Column:
    return sequence(lit(0), when(is_hot_key(keys, hot), _NUM_SALTS - 1).otherwise(0))


def _salt(rows: DataFrame, keys: Keys, hot: HotKeys) -> Column:
    """Return a salt for hot keys, otherwise null. It is a hash of the row, so task retries are deterministic."""
    return when(is_hot_key(keys, hot), pmod(xxhash64(*rows.columns), lit(_NUM_SALTS)))
