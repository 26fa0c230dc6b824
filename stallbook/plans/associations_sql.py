"""Brute-force DuckDB reference queries for market basket analysis."""

_PACK_SKUS_SQL = "SELECT DISTINCT pack_id, sku FROM sales_history WHERE pack_id IS NOT NULL AND sku IS NOT NULL"

BOUGHT_TOGETHER_SQL = f"""
WITH contents AS (SELECT *, count(*) OVER (PARTITION BY sku) AS packs FROM ({_PACK_SKUS_SQL})),
pairs AS (
    SELECT a.sku, a.packs, b.sku AS partner_sku, b.packs AS partner_packs, count(*) AS packs_together
    FROM contents a JOIN contents b ON a.pack_id = b.pack_id AND a.sku <> b.sku GROUP BY ALL
)
SELECT sku, row_number() OVER (PARTITION BY sku ORDER BY packs_together DESC, partner_sku) AS place, partner_sku,
       packs_together, packs_together / packs AS confidence,
       confidence / (partner_packs / (SELECT count(DISTINCT pack_id) FROM contents)) AS lift
FROM pairs QUALIFY place <= 5
"""

FREQUENT_BUNDLES_SQL = f"""
WITH RECURSIVE contents AS ({_PACK_SKUS_SQL}),
subsets AS (
    SELECT pack_id, [sku] AS skus FROM contents
    UNION ALL
    SELECT pack_id, list_append(skus, sku) FROM subsets JOIN contents USING (pack_id)
    WHERE sku > skus[-1] AND len(skus) < 4
)
SELECT skus[1] AS sku_1, skus[2] AS sku_2, skus[3] AS sku_3, skus[4] AS sku_4, len(skus) AS sku_count,
       count(*) AS pack_count
FROM subsets WHERE len(skus) > 1 GROUP BY skus HAVING count(*) >= 3
"""
