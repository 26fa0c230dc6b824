"""DuckDB SQL for price elasticity, the only model with an exact solution."""

PRICE_ELASTICITY_SQL = """
WITH weeks AS (
    SELECT sku, sum(quantity) AS units, sum(sale_amount) / sum(quantity) AS price
    FROM sales_history WHERE sku IS NOT NULL AND quantity > 0 AND sale_amount > 0
    GROUP BY sku, date_trunc('week', date_created)
),
fits AS (
    SELECT sku, count(*) AS week_count, regr_slope(ln(units), ln(price)) AS slope,
           regr_intercept(ln(units), ln(price)) AS base
    FROM weeks GROUP BY sku HAVING count(*) >= 8 AND max(price) > 1.01 * min(price)
)
SELECT sku, week_count, if(abs(slope) < 1e-7, 0, slope) AS elasticity, if(abs(base) < 1e-7, 0, base) AS intercept
FROM fits
"""
