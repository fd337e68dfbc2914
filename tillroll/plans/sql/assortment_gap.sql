-- The monthly best-seller gap of January 2025.
WITH lines AS (SELECT * FROM fact_sales WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND store_id IS NOT NULL), s AS (SELECT count(*) AS sd FROM (SELECT DISTINCT store_id, sales_date FROM lines)), cat AS (SELECT item_code, min(category) AS category FROM item_detail GROUP BY item_code), it AS (SELECT item_code, sum(CAST(round(sales_amount * 100) AS BIGINT)) AS cents, sum(sales_quantity) AS qty FROM lines WHERE item_code IS NOT NULL GROUP BY item_code), ranked AS (
  SELECT it.item_code, cat.category, it.cents / 100.0 AS sales_amount, CAST(it.qty AS BIGINT) AS sales_quantity,
         it.cents / 100.0 / NULLIF(s.sd, 0) AS bpsd, it.qty / NULLIF(s.sd, 0) AS upsd,
         CAST(rank() OVER (PARTITION BY cat.category ORDER BY cents DESC NULLS LAST, qty DESC NULLS LAST) AS BIGINT) AS rank
  FROM it LEFT JOIN cat USING (item_code) CROSS JOIN s), sd AS (SELECT store_id, count(DISTINCT sales_date) AS days FROM lines GROUP BY store_id), ss AS (SELECT store_id, item_code, sum(CAST(round(sales_amount * 100) AS BIGINT)) / 100.0 AS sales_amount FROM lines WHERE item_code IS NOT NULL GROUP BY store_id, item_code), inv AS (SELECT store_id, item_code, sum(order_quantity) AS order_quantity, max(stock_quantity) AS stock_quantity FROM fact_inventory WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' GROUP BY store_id, item_code),
gap AS (
  SELECT DATE '2025-01-01' AS from_date, DATE '2025-01-31' AS to_date, sd.store_id, r.category, r.rank, r.item_code, r.bpsd,
         ss.sales_amount, CAST(inv.order_quantity AS BIGINT) AS order_quantity,
         CAST(inv.stock_quantity AS BIGINT) AS stock_quantity,
         CASE WHEN ss.sales_amount > 0 OR inv.order_quantity > 0 OR inv.stock_quantity > 0 THEN NULL
              ELSE 'missing' END AS missing_item,
         sd.days
  FROM sd CROSS JOIN (SELECT * FROM ranked WHERE rank <= 10) r
  LEFT JOIN ss ON ss.store_id = sd.store_id AND ss.item_code = r.item_code
  LEFT JOIN inv ON inv.store_id = sd.store_id AND inv.item_code = r.item_code)
SELECT from_date, to_date, store_id, category, rank, item_code, bpsd, sales_amount, order_quantity, stock_quantity, missing_item FROM gap
