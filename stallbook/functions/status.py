"""Status, operation and transaction predicates. They never return null, so negating one matches all other rows."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from stallbook.settings import DEFAULTS, Settings


def has_status(status: str) -> Column:
    """Check whether the row's status exactly equals `status`."""
    return col("status").eqNullSafe(status)


def is_approved() -> Column:
    """Check whether the payment was approved."""
    return has_status("approved")


def is_refunded() -> Column:
    """Check whether the payment was fully refunded."""
    return has_status("refunded")


def is_failed(settings: Settings = DEFAULTS) -> Column:
    """Check whether the payment failed. A null status is not a failure."""
    return col("status").isNotNull() & col("status").isin(*settings.failed_statuses)


def is_shipping() -> Column:
    """Check whether the operation is a payment for shipping rather than for goods."""
    return col("operation_type").eqNullSafe("shipping")


def is_sale_settlement() -> Column:
    """Check whether the transaction settles a sale, as opposed to a refund, chargeback, adjustment or withdrawal."""
    return col("transaction_type").eqNullSafe("SETTLEMENT")
