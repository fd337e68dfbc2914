-- Per store and January 2025 trading day: trailing 28-day BPSD.
WITH d AS (SELECT store_id, sales_date,
                  sum(CASE WHEN item_code IS NOT NULL THEN CAST(round(sales_amount * 100) AS BIGINT) END) AS c
           FROM fact_sales WHERE store_id IS NOT NULL AND sales_date BETWEEN DATE '2024-12-05' AND DATE '2025-01-31'
           GROUP BY store_id, sales_date)
SELECT a.store_id, a.sales_date, count(*) AS window_days, coalesce(sum(b.c), 0) / 100.0 AS window_sales,
       coalesce(sum(b.c), 0) / 100.0 / count(*) AS bpsd_28d
FROM d a JOIN d b ON a.store_id = b.store_id AND b.sales_date BETWEEN a.sales_date - 27 AND a.sales_date
WHERE a.sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' GROUP BY a.store_id, a.sales_date
