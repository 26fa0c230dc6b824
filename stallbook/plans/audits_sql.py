"""DuckDB reference queries for the audit jobs."""

from stallbook.plans.common_sql import (
    CURRENT_COSTS,
    CURRENT_OPERATIONS,
    CURRENT_SALES,
    FAILED,
    CREATED_TIMESTAMP,
    MOVEMENTS,
    NOT_SHIPPING,
    divide_money,
    select_latest_snapshot,
    total,
)
from stallbook.plans.reconciliation_sql import PAYMENTS_WITH_UNITS_SQL

DROP_READINESS_SQL = """
SELECT *, activity_rows > 0 AND settlement_rows > 0 AND report_rows > 0 AND cost_snapshot IS NOT NULL AS sales_ready,
       home_snapshot IS NOT NULL AND full_snapshot IS NOT NULL AS inventory_ready
FROM (
    SELECT day AS drop_date,
           (SELECT count(*) FROM activities WHERE drop_date = day) AS activity_rows,
           (SELECT count(*) FROM settlement WHERE drop_date = day) AS settlement_rows,
           (SELECT count(*) FROM sales_report WHERE drop_date = day) AS report_rows,
           (SELECT max(snapshot_date) FROM listing_costs WHERE snapshot_date <= day) AS cost_snapshot,
           (SELECT max(snapshot_date) FROM stock_home WHERE snapshot_date <= day) AS home_snapshot,
           (SELECT max(snapshot_date) FROM stock_full WHERE snapshot_date <= day) AS full_snapshot
    FROM (SELECT drop_date AS day FROM activities
          UNION SELECT drop_date FROM settlement UNION SELECT drop_date FROM sales_report)
)
"""

EXPORT_QUALITY_PROFILE_SQL = f"""
SELECT source_file, file_date, count(*) AS row_count, count(DISTINCT operation_id) AS operations,
       count(DISTINCT operation_id) FILTER (sighting = 1) AS new_operations,
       count(*) FILTER (date_created IS NULL) AS undated_rows,
       count(*) FILTER (date_created IS NOT NULL AND day IS NULL) AS invalid_rows,
       count(*) FILTER (file_date - day > 30) AS late_rows,
       count(*) FILTER (known) AS known_rows, min(day) AS first_day, max(day) AS last_day
FROM (
    SELECT *, {CREATED_TIMESTAMP}::DATE AS day,
           rank() OVER (PARTITION BY operation_id ORDER BY file_date, source_file) AS sighting,
           EXISTS (FROM sales_history h WHERE h.external_reference IS NOT DISTINCT FROM a.external_reference) AS known
    FROM activities a
) GROUP BY ALL
"""

LOOKUP_KEY_CONFLICTS_SQL = f"""
SELECT lookup_name, lookup_key, count(*) AS row_count
FROM (
    SELECT 'settlement' AS lookup_name, source_id AS lookup_key FROM {MOVEMENTS}
    UNION ALL SELECT 'shipping', external_reference
              FROM (SELECT DISTINCT * EXCLUDE (row_no, source_file, file_date, drop_date) FROM activities)
              WHERE operation_type = 'shipping' AND status IS DISTINCT FROM 'refunded'
    UNION ALL SELECT 'listing_costs', listing_id FROM {select_latest_snapshot("listing_costs")}
    UNION ALL SELECT 'stock_full', ml_code FROM {select_latest_snapshot("stock_full")}
    UNION ALL SELECT 'stock_home', sku FROM {select_latest_snapshot("stock_home")}
) GROUP BY ALL HAVING count(*) > 1
"""

HISTORY_VALIDATION_SQL = """
WITH repeating AS (
    SELECT list FROM (SELECT operation_id AS list, unnest(string_split(operation_id, ',')) AS item FROM sales_history)
    WHERE item <> '' QUALIFY count(*) OVER (PARTITION BY item) > 1
),
breaches AS (
    SELECT 'unbalanced' AS rule_name, *,
           transaction_amount - net_received_amount - marketplace_fee - shipping_cost_by_seller
               - shipping_cost_by_customer - coupon_fee - taxes_amount AS gap
    FROM sales_history WHERE amount_refunded = 0 AND gap <> 0
    UNION ALL SELECT 'no_units', *, NULL FROM sales_history WHERE quantity <= 0
    UNION ALL SELECT 'missing_sku', *, NULL FROM sales_history WHERE sku IS NULL
    UNION ALL SELECT 'missing_reference', *, NULL FROM sales_history WHERE external_reference IS NULL
    UNION ALL SELECT 'repeated_operation', *, NULL FROM sales_history WHERE operation_id IN (FROM repeating)
)
SELECT rule_name, operation_id, order_id, date_created, gap::DECIMAL(18,4) AS gap FROM breaches
"""

MISSING_SKU_REPAIR_SQL = """
WITH gaps AS (
    SELECT item_id, reason, count(*) AS line_count, sum(quantity) AS units
    FROM sales_history WHERE sku IS NULL AND item_id IS NOT NULL GROUP BY ALL
),
candidates AS (
    SELECT g.*, sku, h.reason IS NOT DISTINCT FROM g.reason AS same_title
    FROM gaps g LEFT JOIN (FROM sales_history WHERE sku IS NOT NULL) h USING (item_id)
    QUALIFY same_title = max(same_title) OVER (PARTITION BY g.item_id, g.reason)
)
SELECT item_id, reason, line_count, units,
       CASE WHEN sku IS NULL THEN 'none' WHEN same_title THEN 'title' ELSE 'listing' END AS basis, sku AS proposed_sku,
       if(sku IS NULL, NULL, votes / sum(votes) OVER (PARTITION BY item_id, reason)) AS confidence
FROM (SELECT *, count(*) AS votes FROM candidates GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY item_id, reason ORDER BY votes DESC, sku) = 1
"""

MISSING_COST_LISTINGS_SQL = f"""
SELECT item_id, count(*) AS line_count, sum(quantity) AS units, {total("sale_amount")} AS revenue,
       max(date_created) AS last_sale,
       CASE WHEN listing_id IS NULL THEN 'not_listed' WHEN unit_cost IS NULL THEN 'blank_cost' ELSE 'costed_now' END
           AS cost_state
FROM sales_history LEFT JOIN {CURRENT_COSTS} ON listing_id = item_id
WHERE product_cost IS NULL AND date_created >= DATE '2023-06-01' GROUP BY ALL
"""

FEE_RATE_OUTLIERS_SQL = """
WITH rated AS (
    SELECT item_id, operation_id, date_created, sale_amount, marketplace_fee,
           marketplace_fee::DOUBLE / sale_amount::DOUBLE AS fee_rate
    FROM sales_history WHERE sale_amount > 0 AND marketplace_fee > 0
),
medians AS (
    SELECT item_id, (rates[(len(rates) + 1) // 2] + rates[len(rates) // 2 + 1]) / 2 AS median_rate
    FROM (SELECT item_id, list_sort(list(fee_rate)) AS rates FROM rated GROUP BY item_id) WHERE len(rates) >= 5
)
FROM rated JOIN medians USING (item_id) WHERE fee_rate > 2 * median_rate
"""

UNSETTLED_PAYMENTS_SQL = f"""
SELECT operation_id, operation_type, external_reference, order_id, transaction_amount, {CREATED_TIMESTAMP}::DATE AS created_on,
       (SELECT max(file_date) FROM activities) - created_on AS age_days
FROM {CURRENT_OPERATIONS} ANTI JOIN settlement ON source_id = operation_id
WHERE status = 'approved' AND created_on IS NOT NULL
"""

ORPHAN_SETTLEMENTS_SQL = f"""
SELECT source_id, count(*) AS movements, {total("transaction_amount")} AS amount_total,
       min(settlement_date) AS first_settled, max(settlement_date) AS last_settled
FROM {MOVEMENTS}
ANTI JOIN (SELECT operation_id FROM activities UNION SELECT unnest(string_split(operation_id, ',')) FROM sales_history)
    ON source_id = operation_id
WHERE source_id IS NOT NULL AND transaction_type IS DISTINCT FROM 'PAYOUT' GROUP BY source_id
"""

FEE_DISCREPANCIES_SQL = f"""
SELECT operation_id, item_id, -marketplace_fee AS reported_fee, settled_fee,
       (settled_fee - reported_fee)::DECIMAL(18,4) AS overcharge
FROM {CURRENT_OPERATIONS}
JOIN (SELECT source_id, -sum(mkp_fee_amount)::DECIMAL(18,4) AS settled_fee
      FROM {MOVEMENTS} WHERE transaction_type = 'SETTLEMENT' GROUP BY source_id) ON source_id = operation_id
WHERE reported_fee <> 0 AND settled_fee <> reported_fee
"""

REPORT_PAYMENT_MATCH_SQL = f"""
WITH reported AS (FROM {CURRENT_SALES} WHERE sale_no IS NOT NULL AND sale_status IS DISTINCT FROM 'Paquete'),
assigned AS (
    SELECT transaction_amount, coalesce(
        (SELECT sale_no FROM reported WHERE sale_no = p.order_id),
        (SELECT min(sale_no) FROM settlement JOIN reported ON sale_no = pack_id WHERE source_id = p.operation_id),
        order_id) AS paid_for
    FROM {CURRENT_OPERATIONS} p WHERE order_id IS NOT NULL AND {NOT_SHIPPING} AND NOT {FAILED}
),
paid AS (SELECT paid_for, count(*) AS n, sum(transaction_amount) AS amount FROM assigned GROUP BY paid_for)
SELECT coalesce(r.sale_no, paid_for) AS sale_no, coalesce(n, 0) AS payments,
       coalesce(amount, 0)::DECIMAL(28,4) AS paid_amount, product_revenue AS reported_amount,
       CASE WHEN n IS NULL THEN 'report_only' WHEN r.sale_no IS NULL THEN 'payments_only'
            WHEN paid_amount = product_revenue THEN 'matched' ELSE 'amount_differs' END AS outcome
FROM reported r FULL JOIN paid ON r.sale_no = paid_for
"""

SHIPPING_LEAKAGE_SQL = f"""
SELECT *, if(payments = 0, shipping_total, {divide_money("shipping_total * failed::INTEGER", "greatest(payments, 1)")})
              ::DECIMAL(28,4) AS lost_shipping,
       (shipping_total - lost_shipping)::DECIMAL(28,4) AS booked_shipping
FROM (
    SELECT external_reference, count(*) FILTER (operation_type = 'shipping') AS shipments,
           count(*) FILTER ({NOT_SHIPPING}) AS payments, count(*) FILTER ({NOT_SHIPPING} AND {FAILED}) AS failed,
           {total("-shipping_cost", "operation_type = 'shipping'")} AS shipping_total
    FROM {CURRENT_OPERATIONS} WHERE status IS DISTINCT FROM 'refunded' AND external_reference IS NOT NULL GROUP BY ALL
) WHERE shipments > 0
"""

DOUBLE_COUNTED_PAYMENTS_SQL = f"""
SELECT operation_id, count(*) AS times_booked, {total("sale_amount")} AS booked_amount,
       {total("sale_amount", "copy_no > 1")} AS overstated_amount
FROM (SELECT *, row_number() OVER (PARTITION BY operation_id ORDER BY sale_amount DESC NULLS LAST) AS copy_no
      FROM ({PAYMENTS_WITH_UNITS_SQL}))
GROUP BY operation_id HAVING count(*) > 1
"""
