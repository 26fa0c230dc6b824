"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses the table if the job fails mid-write, and breaks concurrent readers. Instead,
each write goes to a new ``version=`` folder, which becomes visible only once its commit marker exists. Existing
files are never modified or deleted. A table supports only one writer at a time.
"""

import re
from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stallbook.schemas import (
    SchemaError,
    conform_to_schema,
    create_empty_df,
    require_schema,
)
from stallbook.session import PARTITIONED_WRITE_CONF, default_conf
from stallbook.sources.filesystem import HadoopFolder, escape_glob

_COMMIT_MARKER = "_COMMITTED"
# Marker file in a date partition that supersedes the same partition in all earlier versions.
_SUPERSEDES = "_SUPERSEDES"
_VISIBLE_FILES_GLOB = "[^_.]*"
_REPLACE = "replace"
_APPEND = "append"
_PATCH = "patch"


class _Version(NamedTuple):
    number: int
    mode: str
    batch: str

    @classmethod
    def at(cls, path: str) -> Self:
        number, mode, batch = path.split("/")[0].removeprefix("version=").split("_", 2)
        return cls(int(number), mode, batch)

    @property
    def folder(self) -> str:
        return f"version={self.number:08d}_{self.mode}_{self.batch}"


class Table:
    """A versioned table with a declared schema, optionally partitioned by one date column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.filed_by = partition_by
        self._folder = HadoopFolder(spark, path)
        self._verified = False

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._versions())

    def has_versions(self, batches: Collection[str]) -> bool:
        """Return whether `read` would find a committed version for `batches`, even an empty one."""
        return bool(self._live_folders(batches))

    def read(self, batches: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, which is empty before the first write and unaffected by later writes.

        If `batches` is given, rows appended under any other batch name are excluded.
        """
        return self._scan(self._live_folders(batches))

    def read_batch(self, batch: str) -> DataFrame:
        """Read the latest version written under this batch name."""
        return self._scan(
            [version.folder for version in self._versions() if version.batch == batch][
                -1:
            ]
        )

    def batches(self) -> set[str]:
        """Return the names of all committed batches."""
        return {version.batch for version in self._versions() if version.batch}

    def replace(self, df: DataFrame, batch: str = "") -> Self:
        """Overwrite the table with `df`."""
        return self._write(df, _REPLACE, batch)

    def append(self, df: DataFrame, batch: str) -> Self:
        """Append `df`, replacing any rows appended under the same batch name so that retries are idempotent."""
        return self._write(df, _APPEND, batch)

    def replace_dates(self, df: DataFrame, dates: Collection[date | str]) -> Self:
        """Write `df`, overwriting the partitions for `dates` and appending to any others."""
        return self._write(df, _PATCH, "", dates)

    def verify(self) -> None:
        """Raise if the folder contains unrelated entries or the latest data files do not match the schema."""
        if unexpected := [
            name
            for name in self._folder.glob(_VISIBLE_FILES_GLOB)
            if not name.startswith("version=")
        ]:
            raise SchemaError(
                f"{self.path} holds {unexpected[0]}, which is not part of a stored table"
            )
        data_folders = (
            version.folder
            for version in self._versions()[::-1]
            if self._folder.glob(f"{version.folder}/{_VISIBLE_FILES_GLOB}")
        )
        if latest_folder := next(data_folders, None):
            df = self.spark.read.parquet(escape_glob(f"{self.path}/{latest_folder}"))
            if self.filed_by in df.columns:
                # Partition values come from folder names, which carry no type information.
                declared_type = self.schema[self.filed_by].dataType
                df = df.withColumn(self.filed_by, df[self.filed_by].cast(declared_type))
            require_schema(df, self.schema, self.path)
        self._verified = True

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted version folders, which are safe to delete while no job uses the table."""
        live_versions = {folder.split("/")[0] for folder in self._live_folders()}
        return [
            f"{self.path}/{folder}"
            for folder in self._folder.glob("version=*")
            if folder not in live_versions
        ]

    def version_sizes(self) -> list[int]:
        """Return the size in bytes of each live version, oldest first."""
        return [self._folder.size(folder) for folder in reversed(self._live_folders())]

    def _versions(self) -> list[_Version]:
        return [
            _Version.at(path)
            for path in self._folder.glob(f"version=*/{_COMMIT_MARKER}")
        ]

    def _live_folders(self, batches: Collection[str] | None = None) -> list[str]:
        """Return the folders in the current snapshot, newest first."""
        folders, seen_batches, superseded = [], set(), set()
        for version in reversed(self._versions()):
            if version.mode == _APPEND:
                if version.batch in seen_batches or (
                    batches is not None and version.batch not in batches
                ):
                    continue
                seen_batches.add(version.batch)
            if superseded:
                folders += [
                    f"{version.folder}/{name}"
                    for name in sorted(self._subfolders(version) - superseded)
                ]
            else:
                folders.append(version.folder)
            if version.mode == _REPLACE:
                break
            if version.mode == _PATCH:
                superseded |= self._subfolders(version, f"/{_SUPERSEDES}")
        return folders

    def _subfolders(self, version: _Version, glob_suffix: str = "") -> set[str]:
        return {
            path.split("/")[1]
            for path in self._folder.glob(
                f"{version.folder}/{self.filed_by}=*{glob_suffix}"
            )
        }

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        # Cap partition discovery parallelism, or Spark would launch a listing task for every subfolder.
        num_cores = self.spark.sparkContext.defaultParallelism
        discovery_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores
        }
        with default_conf(self.spark, discovery_conf):
            df = reader.parquet(
                *[escape_glob(f"{self.path}/{folder}") for folder in folders]
            )
        return df.selectExpr(*self.schema.names)

    def _write(
        self, df: DataFrame, mode: str, batch: str, dates: Collection[date | str] = ()
    ) -> Self:
        if not re.fullmatch(r"[\w.-]*", batch):
            raise ValueError(
                f"A batch name may hold only letters, digits, '_', '.' and '-': {batch!r}"
            )
        if not self._verified:
            self.verify()
        latest_version = max(
            (_Version.at(path).number for path in self._folder.glob("version=*")),
            default=0,
        )
        folder = _Version(latest_version + 1, mode, batch).folder
        writer = conform_to_schema(df, self.schema, self.path).write
        with default_conf(self.spark, PARTITIONED_WRITE_CONF if self.filed_by else {}):
            writer.parquet(
                f"{self.path}/{folder}", partitionBy=self.filed_by, compression="zstd"
            )
        for partition_date in dates:
            self._folder.touch(
                f"{folder}/{self.filed_by}={partition_date}/{_SUPERSEDES}"
            )
        self._folder.touch(f"{folder}/{_COMMIT_MARKER}")
        return self


class UpsertTable:
    """A merge-on-read table whose upsert cost scales with the size of the change rather than the table.

    `combine_fn` reduces any mix of existing and incoming rows to their final state, and must give the same result
    when reapplied to its own partial results. Each merge writes a delta that is applied at read time. Once the
    deltas reach half the size of the base version, the next merge compacts them into a new base.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine_fn: Callable[[DataFrame], DataFrame],
    ):
        self._table = Table(spark, path, schema)
        self._combine = combine_fn

    def read(self, only: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Read the current rows. `only` filters by key first, to avoid merging deltas for other keys."""
        df = self._table.read()
        df = only(df) if only else df
        return (
            self._combine(df).select(*df.columns)
            if len(self._table.version_sizes()) > 1
            else df
        )

    def has_merged(self, batch: str) -> bool:
        """Return whether the named batch has already been merged."""
        return batch in self._table.batches()

    def merge(self, df: DataFrame, batch: str, combined: bool = False) -> None:
        """Upsert `df` into the table. A batch that has already been merged is skipped.

        Set `combined` if the rows in `df` are already reduced by key, which saves a shuffle.
        """
        if self.has_merged(batch):
            return
        df = conform_to_schema(df, self._table.schema, self._table.path)
        base_size, *delta_sizes = self._table.version_sizes() or [0]
        if base_size and 2 * sum(delta_sizes) >= base_size:
            self._table.replace(
                self._combine(df.unionByName(self._table.read())), batch
            )
        else:
            write_fn = self._table.append if base_size else self._table.replace
            write_fn(df if combined else self._combine(df), batch)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    return Table(df.sparkSession, path, df.schema).replace(df).read()
