"""Exact decimal arithmetic on monetary amounts. Casts to four decimal places round half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, signum, try_divide, try_mod
from pyspark.sql.types import DataType, DecimalType

from stallbook.schemas import MONEY, MONEY_TOTAL

# Columns subtracted from a payment's gross amount to get its net amount.
DEDUCTIONS = (
    "marketplace_fee",
    "shipping_cost_by_seller",
    "shipping_cost_by_customer",
    "coupon_fee",
    "taxes_amount",
)

_EXACT_QUANTITY = DecimalType(27, 15)
_INTEGER = DecimalType(38, 0)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(amount: Column | str, result_type: DataType = MONEY_TOTAL) -> Column:
    """Sum `amount` over a group, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(amount)).cast(result_type)


def total_deductions() -> Column:
    """Sum a row's deductions. The result is null if any deduction is null."""
    return expr(" + ".join(DEDUCTIONS))


def cost_of_goods(quantity: Column, unit_cost: Column) -> Column:
    """Multiply quantity by unit cost using decimal arithmetic, even if the quantity is a double."""
    return (quantity.cast(_EXACT_QUANTITY) * unit_cost).cast(MONEY)


def prorate(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Return ``amount * numerator / denominator`` for two integer counts, or null if `denominator` is 0.

    Spark would first reduce a quotient of this precision to six decimal places, which can change how the fourth
    is rounded. To avoid double rounding, this computes in integer ten-thousandths.
    """
    doubled = (F.abs(amount) * 20_000).cast(_INTEGER) * numerator + denominator
    ten_thousandths = try_divide(
        doubled - try_mod(doubled, 2 * denominator), 2 * denominator
    ).cast(_INTEGER)
    return (signum(amount).cast("int") * ten_thousandths / 10_000).cast(MONEY_TOTAL)
