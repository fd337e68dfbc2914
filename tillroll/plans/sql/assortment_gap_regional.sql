-- The best-seller gap with best sellers ranked within each store's zone.
WITH zn AS (SELECT store_id, min(zone) AS zone, min(profile) AS profile FROM store_detail GROUP BY store_id),
lines AS (SELECT l.*, zn.zone FROM fact_sales l LEFT JOIN zn USING (store_id)
          WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND l.store_id IS NOT NULL),
cat AS (SELECT item_code, min(category) AS category FROM item_detail GROUP BY item_code),
sd AS (SELECT zone, store_id, count(DISTINCT sales_date) AS days FROM lines GROUP BY zone, store_id),
s AS (SELECT zone, sum(days) AS sd FROM sd GROUP BY zone),
it AS (SELECT zone, item_code, sum(CAST(round(sales_amount * 100) AS BIGINT)) AS cents, sum(sales_quantity) AS qty
       FROM lines WHERE item_code IS NOT NULL GROUP BY zone, item_code),
ranked AS (SELECT it.zone, it.item_code, cat.category, it.cents / 100.0 / NULLIF(s.sd, 0) AS bpsd,
                  CAST(rank() OVER (PARTITION BY it.zone, cat.category ORDER BY it.cents DESC NULLS LAST, it.qty DESC NULLS LAST) AS BIGINT) AS rank
           FROM it LEFT JOIN cat USING (item_code) JOIN s ON s.zone IS NOT DISTINCT FROM it.zone),
ss AS (SELECT store_id, item_code, sum(CAST(round(sales_amount * 100) AS BIGINT)) / 100.0 AS sales_amount FROM lines WHERE item_code IS NOT NULL GROUP BY store_id, item_code), inv AS (SELECT store_id, item_code, sum(order_quantity) AS order_quantity, max(stock_quantity) AS stock_quantity FROM fact_inventory WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' GROUP BY store_id, item_code)
SELECT sd.zone, DATE '2025-01-01' AS from_date, DATE '2025-01-31' AS to_date, sd.store_id, r.category, r.rank, r.item_code, r.bpsd,
       ss.sales_amount, CAST(inv.order_quantity AS BIGINT) AS order_quantity,
       CAST(inv.stock_quantity AS BIGINT) AS stock_quantity,
       CASE WHEN ss.sales_amount > 0 OR inv.order_quantity > 0 OR inv.stock_quantity > 0 THEN NULL
            ELSE 'missing' END AS missing_item
FROM sd JOIN (SELECT * FROM ranked WHERE rank <= 10) r ON r.zone IS NOT DISTINCT FROM sd.zone
LEFT JOIN ss ON ss.store_id = sd.store_id AND ss.item_code = r.item_code
LEFT JOIN inv ON inv.store_id = sd.store_id AND inv.item_code = r.item_code
