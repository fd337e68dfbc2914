-- Active stores' January sales of the top-ten items they sold.
WITH lines AS (SELECT * FROM fact_sales WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND store_id IS NOT NULL),
cat AS (SELECT item_code, min(category) AS category FROM item_detail GROUP BY item_code),
it AS (SELECT item_code, sum(CAST(round(sales_amount * 100) AS BIGINT)) AS cents, sum(sales_quantity) AS qty
       FROM lines WHERE item_code IS NOT NULL GROUP BY item_code),
ranked AS (SELECT it.item_code, rank() OVER (PARTITION BY cat.category ORDER BY cents DESC NULLS LAST, qty DESC NULLS LAST) AS rank
           FROM it LEFT JOIN cat USING (item_code)),
ss AS (SELECT store_id, item_code, sum(CAST(round(sales_amount * 100) AS BIGINT)) / 100.0 AS sales_amount
       FROM lines WHERE item_code IS NOT NULL GROUP BY store_id, item_code)
SELECT ss.store_id, ss.item_code, ss.sales_amount FROM ss WHERE ss.item_code IN (SELECT item_code FROM ranked WHERE rank <= 10)
