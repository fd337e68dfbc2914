-- The network's ten best-selling SKUs of January 2025.
WITH lines AS (SELECT * FROM fact_sales WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND store_id IS NOT NULL), s AS (SELECT count(*) AS sd FROM (SELECT DISTINCT store_id, sales_date FROM lines)), it AS (SELECT item_code, sum(CAST(round(sales_amount * 100) AS BIGINT)) AS cents, sum(sales_quantity) AS qty FROM lines WHERE item_code IS NOT NULL GROUP BY item_code),
nm AS (SELECT item_code, min(item_name) AS item_name, min(category) AS category FROM item_detail GROUP BY item_code)
SELECT it.item_code, nm.item_name, nm.category, it.cents / 100.0 AS sales_amount, CAST(it.qty AS BIGINT) AS sales_quantity,
       it.cents / 100.0 / NULLIF(s.sd, 0) AS bpsd, it.qty / NULLIF(s.sd, 0) AS upsd
FROM it LEFT JOIN nm USING (item_code) CROSS JOIN s
ORDER BY it.cents DESC NULLS LAST, it.qty DESC NULLS LAST, it.item_code LIMIT 10
