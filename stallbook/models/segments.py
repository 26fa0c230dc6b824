"""Segment SKUs by demand pattern so that each segment can have its own stocking policy."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
)

from stallbook.functions.dates import days_between, week_start
from stallbook.operators.calendar import last_date
from stallbook.sources.scratch import materialize

_FEATURES = ("line_count", "active_weeks", "idle_days")


def build_sales_profiles(sales: DataFrame) -> DataFrame:
    """Compute sales volume, frequency and recency for each SKU."""
    return (
        sales.where(isnotnull("sku"))
        .groupBy("sku")
        .agg(
            count("*").alias("line_count"),
            count_distinct(week_start("date_created")).alias("active_weeks"),
            F.max("date_created").alias("last_sale"),
        )
        .withColumn(
            "idle_days", days_between("last_sale", last_date(sales, "date_created"))
        )
        .drop("last_sale")
    )


def cluster_skus_by_demand(
    sales: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster SKUs with k-means on their standardised log profiles. Segment 1 has the highest volume.

    Most SKUs share their profile with many others, so the model is fitted on distinct profiles weighted by count.
    """
    profiles = materialize(build_sales_profiles(sales))
    log_cols = [log1p(name) for name in _FEATURES]
    num_distinct, means, stddevs = profiles.agg(
        count_distinct(*_FEATURES),
        array(*map(avg, log_cols)),
        array(*map(stddev_pop, log_cols)),
    ).first()
    if num_distinct < 2:
        return profiles.withColumn("segment", lit(1).cast("long"))

    vector = array_to_vector(
        array(
            *[
                (x - mean) / (std or 1.0)
                for x, mean, std in zip(log_cols, means, stddevs)
            ]
        )
    )
    training = (
        profiles.groupBy(*_FEATURES)
        .count()
        .sortWithinPartitions(*_FEATURES)
        .withColumn("features", vector)
    )
    model = KMeans(
        k=min(num_segments, num_distinct),
        weightCol="count",
        seed=seed,
        maxIter=40,
        tol=5e-3,
    ).fit(training)

    volumes = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_volume = sorted(
        range(len(volumes)), key=volumes.__getitem__, reverse=True
    )
    segment = array_position(lit(clusters_by_volume), col("prediction"))
    return model.transform(profiles.withColumn("features", vector)).select(
        "sku", *_FEATURES, segment.alias("segment")
    )
