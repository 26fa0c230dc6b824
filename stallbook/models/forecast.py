"""SKU demand forecasting that, unlike the reorder rule, decays when sales stop and smooths intermittent demand."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    greatest,
    isnotnull,
    lit,
    when,
)

from stallbook.functions.money import coalesce_zero
from stallbook.operators.inventory import (
    daily_units,
    trailing_demand,
    with_replenishment_metrics,
    with_demand,
)
from stallbook.operators.joins import lookup
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources.scratch import materialize

HORIZON_DAYS = 30

# Half-life in days for each feature. A feature is a SKU's exponentially weighted sales rate, scaled to the horizon.
_HALF_LIVES = {"fast": 7, "medium": 21, "slow": 63}
# Backtest origins used for training, in days before the latest origin with known actuals.
_BACKTEST_LAGS = (0, 10, 20, 30)
# Minimum averaging period for a new SKU, so that a single first sale does not inflate its daily rate.
_MIN_AGE_DAYS = 21
# Strength of the equal-weights prior, roughly in units sold.
_PRIOR_UNITS = 50.0
# A SKU whose mean is well below one unit most likely sells none, so forecasting zero lowers the absolute error.
# Backtesting selects the best of these thresholds that under-forecasts total sales by at most the _MAX_BIAS fraction.
_CANDIDATE_THRESHOLDS = [step / 50 for step in range(51)]
_MAX_BIAS = 0.1


def forecast(
    daily_sales: DataFrame, origin: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each SKU's ``forecast_units`` for the `horizon` days after `origin`, using sales up to that date."""
    history = daily_sales.where(col("date_created") <= origin)
    origins = [origin - timedelta(horizon + lag) for lag in _BACKTEST_LAGS]
    backtests = materialize(_build_examples(history, origins, horizon))
    mean = sum(
        weight * col(name) for name, weight in zip(_HALF_LIVES, _fit_weights(backtests))
    )
    prediction = _zero_below(mean, lit(_fit_threshold(backtests, mean)))
    return _build_examples(history, [origin], horizon).select(
        "sku", prediction.alias("forecast_units")
    )


def held_out_forecast(
    sales: DataFrame, horizon: int = HORIZON_DAYS, settings: Settings = DEFAULTS
) -> DataFrame:
    """Hold out the last `horizon` days and return their forecast, actuals and reorder rule baseline per SKU."""
    daily_sales = materialize(daily_units(sales))
    cutoff = _get_latest_date(daily_sales) - timedelta(horizon)
    daily_sales = daily_sales.where(isnotnull("sku"))
    actuals = (
        daily_sales.where(col("date_created") > cutoff)
        .groupBy("sku")
        .agg(F.sum("quantity").alias("units"))
    )
    return (
        trailing_demand(daily_sales.where(col("date_created") <= cutoff), settings)
        .join(forecast(daily_sales, cutoff, horizon), "sku")
        .join(actuals, "sku", "left")
        .withColumns(
            {"actual_units": coalesce_zero("units"), "rule_units": col("units_sold")}
        )
        .select("sku", "actual_units", "rule_units", "forecast_units")
    )


def compare_reorder_quantities(
    stock: DataFrame, sales: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each stock row's reorder quantity when the same rule uses trailing demand and forecast demand."""
    daily_sales = materialize(daily_units(sales))
    forecasts = forecast(
        daily_sales.where(isnotnull("sku")),
        _get_latest_date(daily_sales),
        settings.velocity_days,
    )
    by_rule = with_replenishment_metrics(
        with_demand(stock, daily_sales, settings), settings
    ).select(
        "sku",
        "total_units",
        col("units_sold").alias("rule_units"),
        col("suggested_order").alias("rule_order"),
    )
    by_forecast = lookup(by_rule, forecasts, "sku").withColumn(
        "units_sold", coalesce_zero("forecast_units")
    )
    return with_replenishment_metrics(by_forecast, settings).select(
        *by_rule.columns,
        col("units_sold").alias("forecast_units"),
        col("suggested_order").alias("forecast_order")
    )


def held_out_errors(forecasts: DataFrame) -> DataFrame:
    """Sum the absolute errors of the model and the reorder rule over the output of `held_out_forecast`."""
    return forecasts.agg(
        count("*").alias("skus"),
        F.sum("actual_units").alias("actual_units"),
        F.sum("forecast_units").alias("forecast_units"),
        F.sum(F.abs(col("forecast_units") - col("actual_units"))).alias("model_error"),
        F.sum(F.abs(col("rule_units") - col("actual_units"))).alias("rule_error"),
    )


def _get_latest_date(daily_sales: DataFrame) -> date:
    return daily_sales.agg(F.max("date_created")).first()[0] or date.today()


def _build_examples(
    daily_sales: DataFrame, origins: list[date], horizon: int
) -> DataFrame:
    """Build features for each origin and SKU sold by then, with units sold over the next horizon as ``label``."""
    age = datediff("origin", "date_created")
    history_days = greatest(F.max(age) + 1, lit(_MIN_AGE_DAYS))
    rates = []
    for name, half_life in _HALF_LIVES.items():
        decay = 0.5 ** (1 / half_life)
        weighted_units = F.sum(
            when(age >= 0, greatest("quantity", lit(0.0)) * F.pow(decay, age))
        )
        weighted_days = (1 - F.pow(decay, history_days)) / (1 - decay)
        rates.append((weighted_units / weighted_days * horizon).alias(name))
    future_units = coalesce_zero(
        F.sum(when(age.between(-horizon, -1), col("quantity")))
    )
    return (
        daily_sales.withColumn("origin", explode(lit(origins)))
        .groupBy("sku", "origin")
        .agg(*rates, future_units.alias("label"))
        .where(isnotnull("slow"))
    )


def _fit_weights(backtests: DataFrame) -> list[float]:
    """Fit a ridge regression shrunk towards equal weights, downweighting high-volume SKUs for their higher variance."""
    dim = len(_HALF_LIVES)
    columns = [*_HALF_LIVES, "label"]
    products = [
        col(left) * col(right) / (1 + col("slow"))
        for left in _HALF_LIVES
        for right in columns
    ]
    moments = np.array(
        backtests.agg(*[coalesce_zero(F.sum(expr)) for expr in products]).first()
    ).reshape(dim, -1)
    return np.linalg.solve(
        moments[:, :-1] + _PRIOR_UNITS * np.eye(dim),
        moments[:, -1] + _PRIOR_UNITS / dim,
    ).tolist()


def _fit_threshold(backtests: DataFrame, mean: Column) -> float:
    pred = _zero_below(mean, col("cut_off"))
    actual = col("label")
    by_threshold = backtests.withColumn(
        "cut_off", explode(lit(_CANDIDATE_THRESHOLDS))
    ).groupBy("cut_off")
    metrics = by_threshold.agg(
        F.sum(F.abs(pred - actual)), F.sum(pred) >= (1 - _MAX_BIAS) * F.sum(actual)
    ).collect()
    # Round so that floating-point summation order cannot break a tie.
    return min(
        (
            (round(error, 6), threshold)
            for threshold, error, eligible in metrics
            if eligible
        ),
        default=(0, 0.0),
    )[1]


def _zero_below(mean: Column, threshold: Column) -> Column:
    return when(mean >= threshold, mean).otherwise(0.0)
