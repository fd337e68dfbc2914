-- SKUs ranked within category by sales ascending, then units descending.
WITH lines AS (SELECT * FROM fact_sales WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND store_id IS NOT NULL), s AS (SELECT count(*) AS sd FROM (SELECT DISTINCT store_id, sales_date FROM lines)), cat AS (SELECT item_code, min(category) AS category FROM item_detail GROUP BY item_code), it AS (SELECT item_code, sum(CAST(round(sales_amount * 100) AS BIGINT)) AS cents, sum(sales_quantity) AS qty FROM lines WHERE item_code IS NOT NULL GROUP BY item_code), ranked AS (
  SELECT it.item_code, cat.category, it.cents / 100.0 AS sales_amount, CAST(it.qty AS BIGINT) AS sales_quantity,
         it.cents / 100.0 / NULLIF(s.sd, 0) AS bpsd, it.qty / NULLIF(s.sd, 0) AS upsd,
         CAST(rank() OVER (PARTITION BY cat.category ORDER BY cents ASC NULLS FIRST, qty DESC NULLS LAST) AS BIGINT) AS rank
  FROM it LEFT JOIN cat USING (item_code) CROSS JOIN s)
SELECT item_code, category, sales_amount, sales_quantity, bpsd, upsd, rank FROM ranked
