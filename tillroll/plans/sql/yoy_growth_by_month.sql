-- Monthly network sales of 2025 against the same months of 2024.
WITH lines AS (SELECT *, sales_date >= DATE '2025-01-01' AS cur FROM fact_sales
          WHERE sales_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' AND store_id IS NOT NULL),
mm AS (SELECT CAST(date_trunc('month', sales_date) AS DATE) AS month,
              coalesce(sum(CASE WHEN item_code IS NOT NULL THEN CAST(round(sales_amount * 100) AS BIGINT) END), 0) / 100.0 AS s,
              count(DISTINCT (store_id, sales_date)) AS d
       FROM lines GROUP BY 1),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m))
SELECT months.month, coalesce(c.s, 0) AS sales_amount, coalesce(p.s, 0) AS sales_amount_prior,
       (coalesce(c.s, 0) - coalesce(p.s, 0)) / NULLIF(coalesce(p.s, 0), 0) * 100 AS sales_growth_pct,
       CAST(coalesce(c.d, 0) AS BIGINT) AS storeday, CAST(coalesce(p.d, 0) AS BIGINT) AS storeday_prior,
       coalesce(c.s, 0) / NULLIF(coalesce(c.d, 0), 0) AS bpsd, coalesce(p.s, 0) / NULLIF(coalesce(p.d, 0), 0) AS bpsd_prior,
       (coalesce(c.s, 0) / NULLIF(coalesce(c.d, 0), 0) - coalesce(p.s, 0) / NULLIF(coalesce(p.d, 0), 0))
         / NULLIF(coalesce(p.s, 0) / NULLIF(coalesce(p.d, 0), 0), 0) * 100 AS bpsd_growth_pct
FROM months LEFT JOIN mm c ON c.month = months.month LEFT JOIN mm p ON p.month = months.month - INTERVAL 12 MONTH
