-- Per category: growth, share of network growth, growth against the network.
WITH lines AS (SELECT *, sales_date >= DATE '2025-01-01' AS cur FROM fact_sales
          WHERE sales_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' AND store_id IS NOT NULL), cat AS (SELECT item_code, min(category) AS category FROM item_detail GROUP BY item_code),
days AS (SELECT count(DISTINCT CASE WHEN cur THEN (store_id, sales_date) END) AS d1,
                count(DISTINCT CASE WHEN NOT cur THEN (store_id, sales_date) END) AS d0 FROM lines),
x AS (SELECT l.*, cat.category FROM lines l LEFT JOIN cat USING (item_code) WHERE l.item_code IS NOT NULL),
c AS (SELECT category, coalesce(sum(CASE WHEN cur THEN CAST(round(sales_amount * 100) AS BIGINT) END), 0) / 100.0 AS s1,
             coalesce(sum(CASE WHEN NOT cur THEN CAST(round(sales_amount * 100) AS BIGINT) END), 0) / 100.0 AS s0 FROM x GROUP BY category),
n AS (SELECT sum(s1) AS n1, sum(s0) AS n0 FROM c)
SELECT category, s1 AS sales_amount, s0 AS sales_amount_prior, (s1 - s0) / NULLIF(s0, 0) * 100 AS sales_growth_pct,
       s1 / NULLIF(d1, 0) AS bpsd, s0 / NULLIF(d0, 0) AS bpsd_prior,
       (s1 / NULLIF(d1, 0) - s0 / NULLIF(d0, 0)) / NULLIF(s0 / NULLIF(d0, 0), 0) * 100 AS bpsd_growth_pct,
       (s1 - s0) / NULLIF(n0, 0) * 100 AS contribution_pp,
       (s1 - s0) / NULLIF(s0, 0) * 100 - (n1 - n0) / NULLIF(n0, 0) * 100 AS vs_network_pp
FROM c CROSS JOIN n CROSS JOIN days
