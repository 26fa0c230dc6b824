"""Materialize intermediate tables on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from stallbook.session import PARTITIONED_WRITE_CONF, default_conf
from stallbook.sources.filesystem import escape_glob


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without one gets its own, until it exits."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="stallbook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/stallbook/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the job's output folder: `output` if given, otherwise a new scratch path."""
    return output or new_scratch_path(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` once and read them back, for results that are evaluated lazily after the job returns."""
    return ScratchFolder(rows.sparkSession).materialize(rows)


class ScratchFolder:
    """A unique folder for one run's intermediate tables. Deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._own_folder = new_scratch_path(spark, "scratch")

    def new_path(self) -> str:
        """Return a unique path inside this folder."""
        return f"{self._own_folder}/{uuid.uuid4().hex}"

    def materialize(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        compression: str | None = None,
    ) -> DataFrame:
        """Write `rows` to Parquet and read them back.

        This truncates the lineage like a checkpoint. Parquet also enables column pruning downstream and gives the
        optimizer an accurate size for choosing join strategies. A stronger `compression` than the session default
        suits wide tables, which would not be broadcast anyway.
        """
        path = self.new_path()
        with default_conf(self._spark, PARTITIONED_WRITE_CONF if partition_by else {}):
            # Dictionary encoding is slow to write and makes a table look far smaller than it is in memory.
            writer = rows.write.option("parquet.enable.dictionary", False)
            writer.parquet(path, partitionBy=partition_by, compression=compression)
        return self._spark.read.schema(rows.schema).parquet(escape_glob(path))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._own_folder)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            folder, True
        )
