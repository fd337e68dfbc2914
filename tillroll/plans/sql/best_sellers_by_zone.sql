-- Each zone's ten best sellers.
WITH zn AS (SELECT store_id, min(zone) AS zone, min(profile) AS profile FROM store_detail GROUP BY store_id), cat AS (SELECT item_code, min(category) AS category FROM item_detail GROUP BY item_code),
lines AS (SELECT l.*, zn.zone FROM fact_sales l LEFT JOIN zn USING (store_id)
          WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND l.store_id IS NOT NULL),
zd AS (SELECT zone, count(DISTINCT (store_id, sales_date)) AS sd FROM lines GROUP BY zone),
it AS (SELECT zone, item_code, sum(CAST(round(sales_amount * 100) AS BIGINT)) AS cents, sum(sales_quantity) AS qty
       FROM lines WHERE item_code IS NOT NULL GROUP BY zone, item_code),
r AS (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY cents DESC NULLS LAST, qty DESC NULLS LAST, item_code) AS position FROM it)
SELECT r.zone, CAST(r.position AS INTEGER) AS position, r.item_code, cat.category, r.cents / 100.0 AS sales_amount,
       CAST(r.qty AS BIGINT) AS sales_quantity, r.cents / 100.0 / NULLIF(zd.sd, 0) AS bpsd
FROM r LEFT JOIN cat USING (item_code) JOIN zd ON zd.zone IS NOT DISTINCT FROM r.zone WHERE r.position <= 10
