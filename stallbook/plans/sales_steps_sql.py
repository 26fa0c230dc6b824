"""DuckDB SQL for the sales load steps not covered by `reconciliation_sql`."""

from stallbook.plans.common_sql import (
    CURRENT_SALES,
    FAILED,
    CREATED_TIMESTAMP,
    NOT_SHIPPING,
)
from stallbook.plans.reconciliation_sql import (
    ACTIVITIES_NORMALIZED_SQL,
    BOOKABLE_PAYMENTS_SQL,
    EARNINGS,
    FAILED_PAYMENTS_SQL,
    GROUPED_LINES_SQL,
    MATCHED_OPERATIONS_SQL,
    PAYMENTS_SETTLED_SQL,
    PAYMENTS_WITH_UNITS_SQL,
    SALES_LEDGER_SQL,
    SALES_RECONCILIATION_SQL,
    SHIPPED_PAYMENTS_SQL,
)
from stallbook.schemas import SALES_SCHEMA

_PAYMENT_KEY = "operation_id, external_reference"

UNBOOKED_ACTIVITIES_SQL = """
FROM activities a ANTI JOIN sales_history h ON a.external_reference IS NOT DISTINCT FROM h.external_reference
"""

DATED_ACTIVITIES_SQL = "FROM activities WHERE date_created IS NOT NULL"

POSITIVE_CHARGES_SQL = """
SELECT source_file, row_no,
       -marketplace_fee AS marketplace_fee, -shipping_cost AS shipping_cost, -coupon_fee AS coupon_fee
FROM activities
"""

CREATION_TIMES_SQL = f"""
SELECT source_file, row_no, {CREATED_TIMESTAMP}::DATE AS date_created, strftime({CREATED_TIMESTAMP}, '%H:%M:%S') AS time_created
FROM activities
"""

LISTING_IDS_SQL = "SELECT source_file, row_no, item_id, trim(item_id, 'MCO') AS listing_id FROM activities"

DISTINCT_MOVEMENTS_SQL = """
SELECT * EXCLUDE (source_file, file_date, drop_date), max(file_date) AS file_date FROM settlement GROUP BY ALL
"""

NEWEST_REPORT_ROWS_SQL = f"FROM {CURRENT_SALES}"

SALES_WITH_UNITS_SQL = (
    f"SELECT sale_no, units, channel FROM {CURRENT_SALES} WHERE units <> 0"
)

REFUND_ROUTING_SQL = f"""
SELECT {_PAYMENT_KEY}, status, status IS NOT DISTINCT FROM 'refunded' AS set_aside FROM ({ACTIVITIES_NORMALIZED_SQL})
"""

SETTLEMENT_MATCHES_SQL = f"""
SELECT {_PAYMENT_KEY}, sale_amount, transaction_amount, taxes_amount, settled_fee, pack_id FROM ({MATCHED_OPERATIONS_SQL})
"""

SHIPMENT_ROUTING_SQL = f"""
SELECT {_PAYMENT_KEY}, operation_type, NOT ({NOT_SHIPPING}) AS set_aside FROM ({MATCHED_OPERATIONS_SQL})
"""

PAYMENTS_WITH_SHIPMENT_SQL = f"""
SELECT {_PAYMENT_KEY}, sale_amount, shipping_cost FROM ({MATCHED_OPERATIONS_SQL})
QUALIFY {NOT_SHIPPING} AND bool_or(operation_type = 'shipping') OVER (PARTITION BY external_reference)
"""

SHIPPING_SHARERS_SQL = f"""
SELECT external_reference, count(*) AS payments FROM ({PAYMENTS_WITH_SHIPMENT_SQL})
WHERE external_reference IS NOT NULL GROUP BY ALL
"""

SHIPPING_SHARES_SQL = (
    f"SELECT {_PAYMENT_KEY}, shipping_cost_by_seller FROM ({SHIPPED_PAYMENTS_SQL})"
)

BACKFILLED_FEES_SQL = f"""
SELECT {_PAYMENT_KEY}, m.marketplace_fee AS exported_fee, settled_fee,
       if(exported_fee = 0, settled_fee, exported_fee) AS marketplace_fee
FROM ({MATCHED_OPERATIONS_SQL}) m
"""

BUYER_SHIPPING_SQL = f"""
SELECT {_PAYMENT_KEY}, sale_amount, transaction_amount,
       coalesce(transaction_amount - sale_amount, 0)::DECIMAL(18,4) AS shipping_cost_by_customer
FROM ({SHIPPED_PAYMENTS_SQL})
"""

PAYMENT_DEDUCTIONS_SQL = f"""
SELECT {_PAYMENT_KEY}, marketplace_fee, shipping_cost_by_seller, shipping_cost_by_customer, coupon_fee, taxes_amount
FROM ({PAYMENTS_SETTLED_SQL})
"""

NET_AMOUNTS_SQL = f"SELECT {_PAYMENT_KEY}, sale_amount, net_received_amount FROM ({PAYMENTS_SETTLED_SQL})"

GROSS_AMOUNTS_SQL = f"SELECT {_PAYMENT_KEY}, sale_amount, transaction_amount FROM ({PAYMENTS_SETTLED_SQL})"

FAILURE_ROUTING_SQL = f"SELECT {_PAYMENT_KEY}, status, {FAILED} AS set_aside FROM ({PAYMENTS_SETTLED_SQL})"

ORDER_UNITS_SQL = f"""
SELECT operation_id, order_id, coalesce(units, 0) AS quantity, channel AS marketplace
FROM ({BOOKABLE_PAYMENTS_SQL}) LEFT JOIN {CURRENT_SALES} ON sale_no IS NOT DISTINCT FROM order_id
"""

PACK_UNITS_SQL = f"SELECT operation_id, order_id, pack_id, quantity, marketplace FROM ({PAYMENTS_WITH_UNITS_SQL})"

AMOUNTS_AFTER_REFUNDS_SQL = f"""
SELECT {_PAYMENT_KEY}, transaction_amount, {", ".join(EARNINGS)}, amount_refunded FROM ({PAYMENTS_WITH_UNITS_SQL})
"""

UNCOSTED_LINES_SQL = f"""
SELECT {", ".join(name for name in SALES_SCHEMA.names if name != "product_cost")} FROM ({GROUPED_LINES_SQL})
"""

PAYMENT_LISTS_SQL = (
    f"SELECT order_id, sku, operation_id, payment_type FROM ({GROUPED_LINES_SQL})"
)

LINE_COSTS_SQL = f"SELECT operation_id, item_id, date_created, quantity, product_cost FROM ({SALES_RECONCILIATION_SQL})"

STORED_HISTORY_SQL = "FROM sales_history"

HISTORY_IN_LOAD_ORDER_SQL = (
    "FROM sales_history ORDER BY file_date, date_created, time_created"
)

HISTORY_NEWEST_FIRST_SQL = "FROM sales_history ORDER BY date_created DESC"


def _restrict_to_unbooked(query: str) -> str:
    return f"WITH unbooked AS ({UNBOOKED_ACTIVITIES_SQL}) FROM (WITH activities AS (FROM unbooked) FROM ({query}))"


APPENDED_SALES_SQL = _restrict_to_unbooked(SALES_RECONCILIATION_SQL)

APPENDED_LEDGER_SQL = _restrict_to_unbooked(SALES_LEDGER_SQL)

APPENDED_FAILURES_SQL = _restrict_to_unbooked(FAILED_PAYMENTS_SQL)

SALES_AFTER_LOAD_SQL = f"FROM sales_history UNION ALL FROM ({APPENDED_SALES_SQL})"
