-- Velocity per zone and category over all the zone's store-days.
WITH lines AS (SELECT * FROM fact_sales WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND store_id IS NOT NULL), zn AS (SELECT store_id, min(zone) AS zone, min(profile) AS profile FROM store_detail GROUP BY store_id), cat AS (SELECT item_code, min(category) AS category FROM item_detail GROUP BY item_code),
x AS (SELECT l.*, zn.zone, cat.category FROM lines l LEFT JOIN zn USING (store_id) LEFT JOIN cat USING (item_code)),
zd AS (SELECT zone, count(DISTINCT (store_id, sales_date)) AS storeday FROM x GROUP BY zone),
agg AS (SELECT zone, category, sum(CAST(round(sales_amount * 100) AS BIGINT)) / 100.0 AS sales_amount,
          CAST(sum(sales_quantity) AS BIGINT) AS sales_quantity, sum(CAST(round(profit * 100) AS BIGINT)) / 100.0 AS profit
        FROM x GROUP BY zone, category)
SELECT agg.*, zd.storeday, sales_amount / NULLIF(zd.storeday, 0) AS bpsd, sales_quantity / NULLIF(zd.storeday, 0) AS upsd,
  profit / NULLIF(zd.storeday, 0) AS gppsd, profit / NULLIF(sales_amount, 0) * 100 AS gp_pct
FROM agg JOIN zd ON agg.zone IS NOT DISTINCT FROM zd.zone
