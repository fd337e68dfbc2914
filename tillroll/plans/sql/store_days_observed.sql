-- Each store's trading days in January 2025.
WITH lines AS (SELECT * FROM fact_sales WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND store_id IS NOT NULL)
SELECT store_id, count(DISTINCT sales_date) AS storeday FROM lines GROUP BY store_id
