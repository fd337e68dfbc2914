-- The best-seller gap of every month of 2025, each month on its own.
WITH lines AS (SELECT *, CAST(date_trunc('month', sales_date) AS DATE) AS m FROM fact_sales
          WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND store_id IS NOT NULL),
cat AS (SELECT item_code, min(category) AS category FROM item_detail GROUP BY item_code),
sd AS (SELECT m, store_id, count(DISTINCT sales_date) AS days FROM lines GROUP BY m, store_id),
s AS (SELECT m, sum(days) AS sd FROM sd GROUP BY m),
it AS (SELECT m, item_code, sum(CAST(round(sales_amount * 100) AS BIGINT)) AS cents, sum(sales_quantity) AS qty
       FROM lines WHERE item_code IS NOT NULL GROUP BY m, item_code),
ranked AS (SELECT it.m, it.item_code, cat.category, it.cents / 100.0 / NULLIF(s.sd, 0) AS bpsd,
                  CAST(rank() OVER (PARTITION BY it.m, cat.category ORDER BY it.cents DESC NULLS LAST, it.qty DESC NULLS LAST) AS BIGINT) AS rank
           FROM it LEFT JOIN cat USING (item_code) JOIN s USING (m)),
ss AS (SELECT m, store_id, item_code, sum(CAST(round(sales_amount * 100) AS BIGINT)) / 100.0 AS sales_amount FROM lines
       WHERE item_code IS NOT NULL GROUP BY m, store_id, item_code),
inv AS (SELECT CAST(date_trunc('month', sales_date) AS DATE) AS m, store_id, item_code,
               sum(order_quantity) AS order_quantity, max(stock_quantity) AS stock_quantity
        FROM fact_inventory WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1, 2, 3),
gap AS (
  SELECT sd.m AS from_date, last_day(sd.m) AS to_date, sd.store_id, r.category, r.rank, r.item_code, r.bpsd,
         ss.sales_amount, CAST(inv.order_quantity AS BIGINT) AS order_quantity,
         CAST(inv.stock_quantity AS BIGINT) AS stock_quantity,
         CASE WHEN ss.sales_amount > 0 OR inv.order_quantity > 0 OR inv.stock_quantity > 0 THEN NULL
              ELSE 'missing' END AS missing_item
  FROM sd JOIN (SELECT * FROM ranked WHERE rank <= 10) r ON r.m = sd.m
  LEFT JOIN ss ON ss.m = sd.m AND ss.store_id = sd.store_id AND ss.item_code = r.item_code
  LEFT JOIN inv ON inv.m = sd.m AND inv.store_id = sd.store_id AND inv.item_code = r.item_code)
SELECT from_date, to_date, store_id, category, rank, item_code, bpsd, sales_amount, order_quantity, stock_quantity, missing_item FROM gap
