-- Per store: 2025 against 2024.
WITH lines AS (SELECT *, sales_date >= DATE '2025-01-01' AS cur FROM fact_sales
          WHERE sales_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' AND store_id IS NOT NULL),
a AS (SELECT store_id,
        coalesce(sum(CASE WHEN cur AND item_code IS NOT NULL THEN CAST(round(sales_amount * 100) AS BIGINT) END), 0) / 100.0 AS s1,
        coalesce(sum(CASE WHEN NOT cur AND item_code IS NOT NULL THEN CAST(round(sales_amount * 100) AS BIGINT) END), 0) / 100.0 AS s0,
        count(DISTINCT CASE WHEN cur THEN sales_date END) AS d1,
        count(DISTINCT CASE WHEN NOT cur THEN sales_date END) AS d0
      FROM lines GROUP BY store_id)
SELECT store_id, s1 AS sales_amount, s0 AS sales_amount_prior, (s1 - s0) / NULLIF(s0, 0) * 100 AS sales_growth_pct,
       s1 / NULLIF(d1, 0) AS bpsd, s0 / NULLIF(d0, 0) AS bpsd_prior,
       (s1 / NULLIF(d1, 0) - s0 / NULLIF(d0, 0)) / NULLIF(s0 / NULLIF(d0, 0), 0) * 100 AS bpsd_growth_pct
FROM a
