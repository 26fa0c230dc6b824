"""Tests for table compression and date-partitioned writes."""

import pyarrow.parquet as pq

from stallbook.sources.tables import Table
from tests.support.work import stages_run


def test_stored_tables_are_compressed_with_zstandard(spark, tmp_path):
    df = spark.range(10, numPartitions=1)

    Table(spark, str(tmp_path), df.schema).replace(df)

    (file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_writes_month_of_date_partitions_without_sorting(spark, output, set_conf):
    # Simulate a SparkSession that was not created by this library.
    set_conf("spark.sql.maxConcurrentOutputFileWriters", "0")
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    df = spark.range(3_100, numPartitions=1).selectExpr(
        "id", "date_add(DATE '2023-07-01', int(id % 31)) AS day"
    )

    with stages_run(spark) as stages:
        table = Table(spark, output, df.schema, "day").replace(df)

    assert sorted(table.read().collect()) == df.collect()
    assert max(stage.memory_bytes for stage in stages) == 0
