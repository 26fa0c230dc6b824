"""Subtotals for two-dimensional reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, grouping, lit


def with_subtotals(
    df: DataFrame, first_dim: str, second_dim: str, *measures: Column
) -> DataFrame:
    """Aggregate `measures` over both dimensions, with subtotals and a grand total. A null dimension means "all".

    Unlike a plain cube, this returns a grand total even when the input is empty.
    """
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        lit(True).alias("_blank")
    )
    cube = df.unionByName(placeholder_df, allowMissingColumns=True).cube(
        first_dim, second_dim
    )
    is_output_row = (count("_blank") == 0) | (
        grouping(first_dim) + grouping(second_dim) == 2
    )
    return (
        cube.agg(*measures, is_output_row.alias("_is_real"))
        .where("_is_real")
        .drop("_is_real")
    )
