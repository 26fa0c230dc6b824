"""DuckDB SQL for each stage of the sales reconciliation."""

from stallbook.plans.common_sql import (
    CURRENT_SALES,
    FAILED,
    CREATED_TIMESTAMP,
    MOVEMENTS,
    NOT_SHIPPING,
    divide_money,
    select_latest_snapshot,
)
from stallbook.schemas import CANCELLED_SCHEMA, LEDGER_SCHEMA, SALES_SCHEMA

_DEDUCTIONS = "(marketplace_fee + shipping_cost_by_seller + shipping_cost_by_customer + coupon_fee + taxes_amount)"
EARNINGS = (
    "sale_amount",
    "marketplace_fee",
    "shipping_cost_by_seller",
    "shipping_cost_by_customer",
    "coupon_fee",
    "taxes_amount",
    "net_received_amount",
)
_SUMMED_COLUMNS = ("transaction_amount", "amount_refunded", *EARNINGS)

ACTIVITIES_NORMALIZED_SQL = f"""
SELECT operation_id, moment::DATE AS date_created, item_id, reason, external_reference, sku, status, status_detail,
       operation_type, transaction_amount, -marketplace_fee AS marketplace_fee, -shipping_cost AS shipping_cost,
       -coupon_fee AS coupon_fee, net_received_amount, payment_type, amount_refunded, order_id, shipment_status,
       strftime(moment, '%H:%M:%S') AS time_created, max(file_date) AS file_date
FROM (SELECT * EXCLUDE (date_created), {CREATED_TIMESTAMP} AS moment FROM activities)
WHERE moment IS NOT NULL
  AND source_file NOT IN (SELECT source_file FROM activities WHERE date_created IS NOT NULL AND {CREATED_TIMESTAMP} IS NULL)
GROUP BY ALL
"""

MATCHED_OPERATIONS_SQL = f"""
SELECT a.* EXCLUDE (transaction_amount), a.transaction_amount AS sale_amount, m.transaction_amount,
       -m.taxes_amount AS taxes_amount, -m.mkp_fee_amount AS settled_fee, m.pack_id
FROM ({ACTIVITIES_NORMALIZED_SQL}) a LEFT JOIN {MOVEMENTS} m ON a.operation_id IS NOT DISTINCT FROM m.source_id
WHERE status IS DISTINCT FROM 'refunded'
"""

SHIPPED_PAYMENTS_SQL = f"""
WITH operations AS ({MATCHED_OPERATIONS_SQL}),
shipments AS (SELECT external_reference AS shipped_for, shipping_cost AS cost, true AS paired
              FROM operations WHERE operation_type = 'shipping'),
payments AS (SELECT *, if(external_reference IS NULL, 1, count(*) OVER (PARTITION BY external_reference)) AS sharers
             FROM operations WHERE {NOT_SHIPPING})
SELECT payments.*, if(paired, {divide_money("cost", "sharers")}, shipping_cost)::DECIMAL(18,4) AS shipping_cost_by_seller
FROM payments LEFT JOIN shipments ON external_reference IS NOT DISTINCT FROM shipped_for
"""

PAYMENTS_SETTLED_SQL = f"""
WITH filled AS (
    SELECT * REPLACE (coalesce(if(marketplace_fee = 0, settled_fee, marketplace_fee), 0) AS marketplace_fee,
                      coalesce(taxes_amount, 0) AS taxes_amount,
                      coalesce(shipping_cost_by_seller, 0) AS shipping_cost_by_seller),
           coalesce(transaction_amount - sale_amount, 0)::DECIMAL(18,4) AS shipping_cost_by_customer
    FROM ({SHIPPED_PAYMENTS_SQL})
),
balanced AS (
    SELECT * REPLACE (
        if(transaction_amount <> 0, transaction_amount - {_DEDUCTIONS}, net_received_amount)::DECIMAL(18,4)
            AS net_received_amount,
        coalesce(transaction_amount, net_received_amount + {_DEDUCTIONS})::DECIMAL(18,4) AS transaction_amount)
    FROM filled
)
SELECT {", ".join(name for name in CANCELLED_SCHEMA.names if name != "source_id")} FROM balanced
"""

FAILED_PAYMENTS_SQL = f"""
SELECT {", ".join(CANCELLED_SCHEMA.names)} FROM (SELECT *, NULL::VARCHAR AS source_id FROM ({PAYMENTS_SETTLED_SQL}))
WHERE {FAILED}
"""

BOOKABLE_PAYMENTS_SQL = f"""
FROM ({PAYMENTS_SETTLED_SQL}) WHERE NOT {FAILED}
UNION ALL BY NAME
SELECT * RENAME (shipping_cost AS shipping_cost_by_seller),
       0 AS sale_amount, 0 AS taxes_amount, 0 AS shipping_cost_by_customer
FROM ({ACTIVITIES_NORMALIZED_SQL}) WHERE status = 'refunded'
"""

PAYMENTS_WITH_UNITS_SQL = f"""
WITH counted AS (
    SELECT p.* REPLACE ({", ".join(f"if(amount_refunded = 0, {name}, 0) AS {name}" for name in EARNINGS)},
                        if(amount_refunded = 0, transaction_amount, amount_refunded) AS transaction_amount),
           CASE WHEN o.units <> 0 THEN o.units WHEN k.units <> 0 THEN k.units ELSE 0 END AS quantity,
           coalesce(CASE WHEN o.units <> 0 THEN o.channel WHEN k.units <> 0 THEN k.channel END, 'Mercado Libre')
               AS marketplace
    FROM ({BOOKABLE_PAYMENTS_SQL}) p
    LEFT JOIN {CURRENT_SALES} o ON o.sale_no IS NOT DISTINCT FROM p.order_id
    LEFT JOIN {CURRENT_SALES} k ON k.sale_no IS NOT DISTINCT FROM p.pack_id
)
SELECT {", ".join(name for name in SALES_SCHEMA.names if name != "product_cost")} FROM counted
"""

_PAYMENT_ORDER = "file_date, date_created, time_created, coalesce(operation_id, ''), coalesce(payment_type, '')"
GROUPED_LINES_SQL = f"""
SELECT order_id, sku, reason, item_id, external_reference, marketplace, status, status_detail, operation_type,
       shipment_status, pack_id,
       max(date_created) AS date_created, max(time_created) AS time_created, max(file_date) AS file_date,
       {", ".join(f"coalesce(sum({name}), 0)::DECIMAL(18,4) AS {name}" for name in _SUMMED_COLUMNS)},
       avg(quantity) AS quantity,
       string_agg(coalesce(operation_id, ''), ',' ORDER BY {_PAYMENT_ORDER}) AS operation_id,
       string_agg(coalesce(payment_type, ''), ',' ORDER BY {_PAYMENT_ORDER}) AS payment_type
FROM ({PAYMENTS_WITH_UNITS_SQL}) GROUP BY ALL
"""

SALES_RECONCILIATION_SQL = f"""
SELECT {", ".join(SALES_SCHEMA.names)}
FROM (
    SELECT * REPLACE (trim(item_id, 'MCO') AS item_id),
           if(date_created >= DATE '2023-06-01', quantity::DECIMAL(20,6) * unit_cost, NULL)::DECIMAL(18,4)
               AS product_cost
    FROM ({GROUPED_LINES_SQL})
    LEFT JOIN {select_latest_snapshot("listing_costs")} ON trim(item_id, 'MCO') IS NOT DISTINCT FROM listing_id
)
"""


def build_ledger_sql(lines_sql: str) -> str:
    """Build SQL that unpivots the order lines returned by `lines_sql` into ledger entries."""
    measures = [*_SUMMED_COLUMNS, "product_cost"]
    return f"""
    SELECT {", ".join(LEDGER_SCHEMA.names)}
    FROM (SELECT *, unnest({measures}) AS transaction_type, unnest([{", ".join(measures)}]) AS amount FROM ({lines_sql}))
    WHERE amount IS DISTINCT FROM 0
    """


SALES_LEDGER_SQL = build_ledger_sql(SALES_RECONCILIATION_SQL)
