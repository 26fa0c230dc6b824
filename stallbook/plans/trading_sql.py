"""DuckDB SQL for the profit, cash and payment reports."""

from stallbook.plans.common_sql import (
    CURRENT_OPERATIONS,
    CURRENT_SALES,
    FAILED,
    CREATED_TIMESTAMP,
    MOVEMENTS,
    NOT_SHIPPING,
    REPORTED_SALE_DATE,
    total,
)

_SALES_WITH_MONTH = "(SELECT *, date_trunc('month', date_created)::DATE AS sale_month FROM sales_history)"
_PAYMENT_ATTEMPTS = f"(SELECT *, {CREATED_TIMESTAMP} AS moment FROM {CURRENT_OPERATIONS} WHERE moment IS NOT NULL AND {NOT_SHIPPING})"

SALES_HISTORY_STATEMENT_SQL = """
SELECT *, (sum(net_received_amount) OVER (ORDER BY line_no))::DECIMAL(28,4) AS running_net
FROM (
    SELECT row_number() OVER (ORDER BY file_date, date_created, time_created, operation_id, net_received_amount)
               AS line_no,
           file_date, date_created, time_created, operation_id, net_received_amount
    FROM sales_history
)
"""

MONTHLY_PROFIT_AND_LOSS_SQL = f"""
SELECT sale_month, marketplace, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(quantity), 0) AS units,
       {total("transaction_amount")} AS transaction_amount, {total("sale_amount")} AS sale_amount,
       {total("marketplace_fee")} AS marketplace_fee, {total("shipping_cost_by_seller")} AS shipping_cost_by_seller,
       {total("shipping_cost_by_customer")} AS shipping_cost_by_customer, {total("coupon_fee")} AS coupon_fee,
       {total("taxes_amount")} AS taxes_amount, {total("amount_refunded")} AS amount_refunded,
       {total("net_received_amount")} AS net_received_amount, {total("product_cost")} AS product_cost,
       count(*) - count(product_cost) AS uncosted_lines, {total("net_received_amount - product_cost")} AS margin
FROM {_SALES_WITH_MONTH} GROUP BY CUBE (sale_month, marketplace)
"""

TOP_SKUS_BY_MARGIN_SQL = f"""
WITH margins AS (
    SELECT sale_month, sku, {total("net_received_amount - product_cost")} AS margin, {total("sale_amount")} AS revenue,
           sum(quantity) AS units
    FROM {_SALES_WITH_MONTH} WHERE sku IS NOT NULL AND product_cost IS NOT NULL GROUP BY ALL
)
SELECT sale_month, side, place, sku, margin, revenue, units
FROM (
    SELECT *, 'best' AS side, row_number() OVER (PARTITION BY sale_month ORDER BY margin DESC, sku) AS place
    FROM margins
    UNION ALL SELECT *, 'worst', row_number() OVER (PARTITION BY sale_month ORDER BY margin, sku) FROM margins
) WHERE place <= 10
"""

SKU_ABC_CLASSES_SQL = f"""
SELECT sku, revenue, place, through / overall AS cumulative_share,
       CASE WHEN through - revenue < 0.8 * overall THEN 'A'
            WHEN through - revenue < 0.95 * overall THEN 'B' ELSE 'C' END
           AS abc_class
FROM (
    SELECT *, row_number() OVER w AS place, sum(revenue) OVER w AS through, sum(revenue) OVER () AS overall
    FROM (SELECT sku, {total("sale_amount")} AS revenue FROM sales_history WHERE sku IS NOT NULL GROUP BY sku)
    WHERE revenue > 0 WINDOW w AS (ORDER BY revenue DESC, sku)
)
"""

DAILY_SALES_TREND_SQL = f"""
WITH calendar AS (
    SELECT marketplace, unnest((SELECT generate_series(min(date_created), max(date_created), INTERVAL 1 DAY)
                                FROM sales_history))::DATE AS date_created
    FROM (SELECT DISTINCT marketplace FROM sales_history)
),
days AS (
    SELECT marketplace, date_created AS sale_day, count(quantity) AS line_count, coalesce(sum(quantity), 0) AS units,
           {total("sale_amount")} AS revenue
    FROM calendar LEFT JOIN sales_history USING (marketplace, date_created) GROUP BY ALL
)
SELECT d.*, {total("e.revenue", "d.sale_day - e.sale_day < 7")} AS revenue_7d,
       {total("e.revenue", "d.sale_day - e.sale_day < 30")} AS revenue_30d,
       {total("e.revenue", "e.sale_day >= date_trunc('month', d.sale_day)")} AS revenue_mtd,
       max(e.revenue) FILTER (d.sale_day - e.sale_day = 7) AS revenue_week_ago
FROM days d JOIN days e ON d.marketplace = e.marketplace AND e.sale_day <= d.sale_day GROUP BY ALL
"""

SKU_REFUND_RATES_SQL = """
WITH refunded_lists AS (
    SELECT list FROM (SELECT operation_id AS list, unnest(string_split(operation_id, ',')) AS item FROM sales_history)
    WHERE item IN (SELECT operation_id FROM activities WHERE amount_refunded > 0)
)
SELECT sku, count(*) AS line_count, count(*) FILTER (at_load) AS refunded_at_load,
       count(*) FILTER (named AND NOT at_load) AS refunded_later, avg((named OR at_load)::INTEGER) AS refund_rate,
       coalesce(sum(quantity) FILTER (named OR at_load), 0) AS refunded_units
FROM (SELECT *, amount_refunded <> 0 AS at_load, operation_id IN (FROM refunded_lists) AS named FROM sales_history)
WHERE sku IS NOT NULL GROUP BY sku
"""

SETTLEMENT_CASH_BALANCE_SQL = f"""
SELECT *, (sum(net_change) OVER (ORDER BY settlement_date))::DECIMAL(28,4) AS balance
FROM (
    SELECT settlement_date, count(*) AS movements,
           {total("transaction_amount", "transaction_type = 'SETTLEMENT'")} AS settled,
           {total("transaction_amount", "transaction_type = 'REFUND'")} AS refunded,
           {total("transaction_amount", "transaction_type = 'CHARGEBACK'")} AS charged_back,
           {total("transaction_amount", "transaction_type = 'PAYOUT'")} AS paid_out,
           ({total("transaction_amount")} - settled - refunded - charged_back - paid_out)::DECIMAL(28,4)
               AS other_amount,
           {total("mkp_fee_amount")} AS fees, {total("taxes_amount")} AS taxes,
           ({total("transaction_amount")} + fees + taxes)::DECIMAL(28,4) AS net_change
    FROM {MOVEMENTS} WHERE settlement_date IS NOT NULL GROUP BY settlement_date
)
"""

BELOW_COST_SALES_SQL = f"""
WITH sold AS (
    SELECT sale_no, sku, trim(item_id, 'MCO') AS listing_id, {REPORTED_SALE_DATE} AS sold_on, units, total_amount
    FROM {CURRENT_SALES} WHERE sale_no IS NOT NULL AND units > 0 AND coalesce(refunds, 0) = 0 AND sold_on IS NOT NULL
),
costs AS (
    SELECT listing_id, snapshot_date AS cost_date, max(unit_cost) AS cost
    FROM listing_costs WHERE unit_cost IS NOT NULL GROUP BY ALL
)
SELECT sold.*, cost_date, (units * cost)::DECIMAL(18,4) AS product_cost,
       (product_cost - total_amount)::DECIMAL(18,4) AS loss
FROM sold ASOF JOIN costs ON sold.listing_id = costs.listing_id AND sold_on >= cost_date
WHERE total_amount < product_cost
"""

PAYMENT_METHOD_MIX_SQL = f"""
WITH pairings AS (
    SELECT sale_month, unnest(string_split(operation_id, ',')) AS operation,
           unnest(string_split(payment_type, ',')) AS kind,
           list_unique(list_filter(string_split(operation_id, ','), lambda item: item <> '')) > 1 AS is_split
    FROM {_SALES_WITH_MONTH}
)
SELECT *, payments / sum(payments) OVER (PARTITION BY sale_month) AS month_share
FROM (
    SELECT sale_month, coalesce(nullif(kind, ''), 'unknown') AS payment_method, count(DISTINCT operation) AS payments,
           count(DISTINCT operation) FILTER (is_split) AS split_payments
    FROM pairings WHERE operation <> '' GROUP BY ALL
)
"""

PAYMENT_FAILURE_RATES_SQL = f"""
WITH weekly AS (
    SELECT *, date_trunc('week', moment)::DATE AS week_start, if({FAILED}, status_detail, NULL) AS cause
    FROM {_PAYMENT_ATTEMPTS}
)
SELECT week_start, payment_type, count(*) AS attempts, count(*) FILTER (status = 'cancelled') AS cancelled,
       count(*) FILTER (status = 'rejected') AS rejected, count(*) FILTER (status = 'pending') AS pending,
       avg({FAILED}::INTEGER) AS failure_rate, {total("transaction_amount", FAILED)} AS failed_amount,
       first(cause ORDER BY cases DESC, cause) AS top_cause
FROM (SELECT *, count(cause) OVER (PARTITION BY week_start, payment_type, cause) AS cases FROM weekly) GROUP BY ALL
"""

FAILED_PAYMENT_RECOVERY_SQL = f"""
SELECT f.operation_id, f.order_id, f.payment_type, f.moment AS failed_at, a.operation_id AS recovered_by,
       a.payment_type AS recovered_with, date_diff('second', f.moment, a.moment) AS seconds_to_recovery
FROM (FROM {_PAYMENT_ATTEMPTS} WHERE {FAILED} AND order_id IS NOT NULL) f
LEFT JOIN (FROM {_PAYMENT_ATTEMPTS} WHERE status = 'approved') a ON a.order_id = f.order_id AND a.moment >= f.moment
QUALIFY row_number() OVER (PARTITION BY f.operation_id ORDER BY a.moment, a.operation_id) = 1
"""
