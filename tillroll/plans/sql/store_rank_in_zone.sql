-- Each branch's rank within its zone by sales per store-day.
WITH lines AS (SELECT * FROM fact_sales WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND store_id IS NOT NULL), zn AS (SELECT store_id, min(zone) AS zone, min(profile) AS profile FROM store_detail GROUP BY store_id),
st AS (SELECT store_id, count(DISTINCT sales_date) AS storeday,
              coalesce(sum(CASE WHEN item_code IS NOT NULL THEN CAST(round(sales_amount * 100) AS BIGINT) END), 0) / 100.0 AS sales_amount
       FROM lines GROUP BY store_id),
y AS (SELECT zn.zone, st.*, st.sales_amount / NULLIF(st.storeday, 0) AS bpsd FROM st LEFT JOIN zn USING (store_id))
SELECT zone, store_id, storeday, sales_amount, bpsd,
       rank() OVER (PARTITION BY zone ORDER BY bpsd DESC NULLS LAST) AS rank_in_zone,
       count(*) OVER (PARTITION BY zone) AS stores_in_zone FROM y
