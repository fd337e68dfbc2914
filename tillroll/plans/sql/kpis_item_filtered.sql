-- Per store: Snack sales in the morning block over all the store's days.
WITH lines AS (SELECT * FROM fact_sales WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND store_id IS NOT NULL), cat AS (SELECT item_code, min(category) AS category FROM item_detail GROUP BY item_code),
x AS (SELECT l.*, cat.category FROM lines l LEFT JOIN cat USING (item_code))
SELECT *, sales_amount / NULLIF(storeday, 0) AS bpsd, sales_quantity / NULLIF(storeday, 0) AS upsd,
  profit / NULLIF(storeday, 0) AS gppsd, profit / NULLIF(sales_amount, 0) * 100 AS gp_pct FROM (SELECT store_id,
  coalesce(sum(CASE WHEN category = 'Snack' AND time_range = 'morning' AND item_code IS NOT NULL THEN CAST(round(sales_amount * 100) AS BIGINT) END), 0) / 100.0 AS sales_amount,
  CAST(coalesce(sum(CASE WHEN category = 'Snack' AND time_range = 'morning' AND item_code IS NOT NULL THEN sales_quantity END), 0) AS BIGINT) AS sales_quantity,
  coalesce(sum(CASE WHEN category = 'Snack' AND time_range = 'morning' AND item_code IS NOT NULL THEN CAST(round(profit * 100) AS BIGINT) END), 0) / 100.0 AS profit,
  count(DISTINCT sales_date) AS storeday
FROM x GROUP BY store_id)
