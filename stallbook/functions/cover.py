"""Inventory replenishment expressions: days of cover and reorder quantity."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, try_divide, when

from stallbook.settings import DEFAULTS, Settings


def daily_velocity(units_sold: Column, settings: Settings = DEFAULTS) -> Column:
    """Return the average units sold per day."""
    return units_sold / settings.velocity_days


def lead_time_demand(units_sold: Column, settings: Settings = DEFAULTS) -> Column:
    """Return the units expected to sell before an order placed now arrives."""
    return daily_velocity(units_sold, settings) * settings.lead_time_days


def lead_time_surplus(
    units: Column, units_sold: Column, settings: Settings = DEFAULTS
) -> Column:
    """Return `units` minus lead-time demand, scaled to avoid division so that a tie is exactly 0."""
    lead_time_ratio = Fraction(settings.lead_time_days, settings.velocity_days)
    return units * lead_time_ratio.denominator - units_sold * lead_time_ratio.numerator


def days_of_cover(
    stock: Column, velocity: Column, settings: Settings = DEFAULTS
) -> Column:
    """Return the days until stockout. Null stock and stock with no sales get ``max_cover_days``."""
    max_days = lit(float(settings.max_cover_days))
    return when(stock == 0, 0.0).otherwise(least(try_divide(stock, velocity), max_days))


def reorder_quantity(target: Column, stock_at_arrival: Column) -> Column:
    """Return the units needed to bring `stock_at_arrival` up to `target`, or 0 if the stock is null."""
    zero = lit(0.0)
    shortfall = target - greatest(stock_at_arrival, zero)
    return when(stock_at_arrival.isNotNull(), greatest(shortfall, zero)).otherwise(zero)


def cover_bucket(days: Column, settings: Settings = DEFAULTS) -> Column:
    """Return the bucket label for the given days of cover."""
    label = when(days == 0, settings.sold_out_label)
    for upper_bound, name in settings.cover_buckets:
        label = label.when(days <= upper_bound, name)
    return label.otherwise(settings.overstock_label)
