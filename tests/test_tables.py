from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, raise_error

from stallbook.schemas import DATE, TEXT, BIGINT, SchemaError, columns
from stallbook.sources.scratch import ScratchFolder, shared_folder
from stallbook.sources.tables import UpsertTable, Table
from tests.support.example import collect_tuples

SCHEMA = columns(name=TEXT, day=DATE)
MONDAY, TUESDAY, WEDNESDAY = (date(2023, 7, day) for day in (3, 4, 5))


def rows(spark, **days_by_name):
    values = ", ".join(
        f"('{name}', DATE '{day}')" for name, day in days_by_name.items()
    )
    return spark.sql(f"VALUES {values} AS (name, day)")


def names(df):
    return "".join(name for (name,) in collect_tuples(df, "name"))


def test_appending_same_batch_overwrites_previous_version(spark, output):
    table = Table(spark, output, SCHEMA)
    assert table.read().schema == SCHEMA
    assert names(table.read()) == ""

    table.append(rows(spark, a=MONDAY), "first").append(rows(spark, b=MONDAY), "second")
    table.append(rows(spark, c=MONDAY), "first")

    assert (
        names(table.read()),
        names(table.read({"second"})),
        names(table.read_batch("first")),
    ) == ("bc", "b", "c")
    assert [Path(folder).name for folder in table.obsolete_folders()] == [
        "version=00000001_append_first"
    ]


def test_replace_can_read_from_same_table_and_is_atomic(spark, output):
    table = Table(spark, output, SCHEMA).replace(rows(spark, a=MONDAY))
    snapshot_df = table.read()

    table.replace(snapshot_df.union(rows(spark, b=MONDAY)))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            snapshot_df.withColumn("name", raise_error(lit("made-up failure")))
        )

    assert (names(snapshot_df), names(table.read())) == ("a", "ab")
    assert names(table.replace(rows(spark, c=MONDAY)).read()) == "c"


def test_replace_dates_overwrites_only_specified_partitions(spark, output):
    table = Table(spark, output, SCHEMA, "day")
    table.append(rows(spark, a=MONDAY, b=TUESDAY), "first").append(
        rows(spark, c=TUESDAY, d=WEDNESDAY), "second"
    )

    table.replace_dates(rows(spark, e=TUESDAY), [TUESDAY, WEDNESDAY]).append(
        rows(spark, f=TUESDAY), "third"
    )

    assert collect_tuples(table.read(), "name", "day") == [
        ("a", MONDAY),
        ("e", TUESDAY),
        ("f", TUESDAY),
    ]
    table.verify()


def test_invalid_writes_are_rejected(spark, output):
    table = Table(spark, output, SCHEMA)

    with pytest.raises(SchemaError, match="lacks the columns day"):
        table.replace(rows(spark, a=MONDAY).drop("day"))
    with pytest.raises(ValueError, match="batch name"):
        table.append(rows(spark, a=MONDAY), "../elsewhere")
    table.replace(rows(spark, a=MONDAY))
    with pytest.raises(SchemaError, match="unexpected"):
        Table(spark, output, columns(name=TEXT)).replace(rows(spark, b=MONDAY))
    assert names(table.read()) == "a"


def test_unmanaged_files_are_not_treated_as_empty_table(spark, output):
    rows(spark, a=MONDAY).write.parquet(output)

    with pytest.raises(SchemaError, match="not part of a stored table"):
        Table(spark, output, SCHEMA).verify()


def test_small_merges_do_not_rewrite_a_large_table(spark, output):
    def make_batch(row_count):
        return spark.range(row_count).select(
            md5(col("id").cast("string")).alias("key"), lit(1).alias("n")
        )

    def count_rewrites():
        return len(list(Path(output).glob("*_replace_*")))

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = UpsertTable(spark, output, columns(key=TEXT, n=BIGINT), sum_by_key)
    for batch_name, row_count in [
        ("large", 10_000),
        ("small", 10),
        ("small", 10),
        ("large-too", 10_000),
    ]:
        table.merge(make_batch(row_count), batch_name)
    assert (
        collect_tuples(table.read().groupBy("n").count(), "n", "count"),
        count_rewrites(),
    ) == ([(2, 9_990), (3, 10)], 1)

    table.merge(make_batch(1), "last")

    assert (
        collect_tuples(table.read().groupBy("n").count(), "n", "count"),
        count_rewrites(),
    ) == ([(2, 9_990), (3, 9), (4, 1)], 2)


def test_scratch_uses_shared_folder_and_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "kept").write_text("not the run's own")

    with mock.patch(
        "stallbook.sources.scratch.shared_folder", return_value=str(tmp_path)
    ), ScratchFolder(spark) as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
        assert list(tmp_path.rglob("*.parquet"))

    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["kept"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_mock = mock.Mock()
    spark_mock.conf.get.return_value = "hdfs://shared/"
    spark_mock.sparkContext.getCheckpointDir.return_value = None
    spark_mock.sparkContext.master = "yarn"
    assert shared_folder(spark_mock) == "hdfs://shared"

    spark_mock.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(spark_mock)
