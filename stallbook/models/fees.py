"""Estimate marketplace fees for payments whose export does not include them yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    least,
    lit,
    log2,
    percentile_approx,
)

from stallbook.functions.money import coalesce_zero
from stallbook.functions.status import is_approved, is_sale_settlement
from stallbook.operators.activities import get_latest_operations
from stallbook.operators.joins import hot_keys, lookup
from stallbook.sources.scratch import materialize

# The fee rate depends on the listing, and a fixed charge raises the effective rate for low-priced sales. These are
# the grouping keys for comparable payments, from most to least specific.
_PEER_GROUPS = (("item_id", "price_band"), ("item_id",), ("price_band",))
_BANDS_PER_DOUBLING = 2
_MEDIAN_ACCURACY = 200


def estimate_fees(charged_payments: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``estimated_fee`` to `payments`, using the median rate of the most specific peer group in `charged_payments`.

    Medians are robust to occasional overcharges, and their quantile sketches stay small for a listing of any size.
    """
    amount = col("transaction_amount").cast("double")
    price_band = floor(log2(amount) * _BANDS_PER_DOUBLING)
    observed_rates = charged_payments.withColumns(
        {"price_band": price_band, "rate": -col("marketplace_fee") / amount}
    )
    median_rate = percentile_approx("rate", 0.5, _MEDIAN_ACCURACY)

    enriched_df = payments.withColumn("price_band", price_band)
    rate_cols = []
    skewed_keys = hot_keys(enriched_df, *_PEER_GROUPS)
    for join_keys in _PEER_GROUPS:
        rate_cols.append("rate_by_" + "_".join(join_keys))
        medians = observed_rates.groupBy(*join_keys).agg(
            median_rate.alias(rate_cols[-1])
        )
        enriched_df = lookup(
            enriched_df, medians, join_keys, match_nulls=False, hot=skewed_keys
        )
    rate = coalesce(*rate_cols, observed_rates.agg(median_rate).scalar(), lit(0.0))
    return enriched_df.select(
        *payments.columns, (least(rate, lit(1.0)) * amount).alias("estimated_fee")
    )


def estimate_missing_fees(activities: DataFrame, settlement: DataFrame) -> DataFrame:
    """Estimate the fee for each approved payment that has none. The settled fee is included for comparison only."""
    payments = materialize(
        get_latest_operations(activities)
        .where(
            is_approved()
            & (col("operation_type") == "regular_payment")
            & (col("transaction_amount") > 0)
        )
        .select("operation_id", "item_id", "transaction_amount", "marketplace_fee")
    )
    settled_fees = (
        settlement.where(is_sale_settlement())
        .groupBy(col("source_id").alias("operation_id"))
        .agg(F.max(-col("mkp_fee_amount")).alias("settled_fee"))
    )
    fee = coalesce_zero("marketplace_fee")
    estimates = estimate_fees(payments.where(fee < 0), payments.where(fee == 0)).join(
        settled_fees, "operation_id", "left"
    )
    return estimates.select(
        "operation_id", "transaction_amount", "settled_fee", "estimated_fee"
    )
