-- Per SKU: correct BPSD beside the one counting only its selling days.
WITH lines AS (SELECT * FROM fact_sales WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND store_id IS NOT NULL), s AS (SELECT count(*) AS sd FROM (SELECT DISTINCT store_id, sales_date FROM lines)),
it AS (SELECT item_code, sum(CAST(round(sales_amount * 100) AS BIGINT)) / 100.0 AS sales_amount,
              count(DISTINCT (store_id, sales_date)) AS selling_days FROM lines WHERE item_code IS NOT NULL GROUP BY item_code)
SELECT item_code, sales_amount, selling_days, s.sd AS storeday, sales_amount / NULLIF(s.sd, 0) AS bpsd,
       sales_amount / NULLIF(selling_days, 0) AS naive_bpsd, s.sd / NULLIF(selling_days, 0) AS inflation
FROM it CROSS JOIN s
