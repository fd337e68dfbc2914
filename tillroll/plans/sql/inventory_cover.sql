-- Days of stock on hand per active store and SKU at January 2025's last snapshot.
WITH lines AS (SELECT * FROM fact_sales WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND store_id IS NOT NULL),
snap AS (SELECT store_id, item_code, max(sales_date) AS snapshot_date FROM fact_inventory
         WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' GROUP BY store_id, item_code),
latest AS (SELECT s.store_id, s.item_code, s.snapshot_date,
                  (SELECT max(i.stock_quantity) FROM fact_inventory i WHERE i.store_id = s.store_id
                     AND i.item_code = s.item_code AND i.sales_date = s.snapshot_date) AS stock_quantity
           FROM snap s),
days AS (SELECT store_id, count(DISTINCT sales_date) AS storeday FROM lines GROUP BY store_id),
units AS (SELECT store_id, item_code, sum(sales_quantity) AS units FROM lines WHERE item_code IS NOT NULL GROUP BY 1, 2)
SELECT latest.store_id, latest.item_code, latest.snapshot_date, latest.stock_quantity,
       CAST(coalesce(units.units, 0) AS BIGINT) AS units, days.storeday,
       coalesce(units.units, 0) / days.storeday AS upsd,
       CASE WHEN coalesce(units.units, 0) > 0 THEN latest.stock_quantity / (coalesce(units.units, 0) / days.storeday) END AS cover_days
FROM latest JOIN days USING (store_id) LEFT JOIN units ON units.store_id = latest.store_id AND units.item_code = latest.item_code
