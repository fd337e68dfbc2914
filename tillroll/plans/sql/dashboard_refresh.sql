-- All dashboard panels: first quarter of 2025, stores of METRO and NORTHEAST, drinks.
WITH s AS (SELECT * FROM (SELECT store_id, min(zone) AS zone, min(profile) AS profile FROM store_detail GROUP BY store_id) WHERE zone IN ('METRO', 'NORTHEAST')),
i AS (SELECT * FROM (SELECT item_code, min(item_name) AS item_name, min(group_item) AS group_item, min(category) AS category, min(sub_category) AS sub_category
      FROM item_detail GROUP BY item_code) WHERE group_item = 'Drinks'),
l AS (SELECT f.*, zone, profile FROM fact_sales f JOIN s USING (store_id) WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'),
d AS (SELECT l.*, item_name, category, sub_category, CAST(round(sales_amount * 100) AS BIGINT) AS c, CAST(round(l.profit * 100) AS BIGINT) AS p FROM l JOIN i USING (item_code)),
total_days AS (SELECT count(DISTINCT (store_id, sales_date)) AS n FROM l),
panels AS (
  SELECT 'total' AS panel, CAST(NULL AS VARCHAR) AS label, CAST(NULL AS VARCHAR) AS sublabel, CAST(NULL AS BIGINT) AS position, sum(c) AS c, sum(sales_quantity) AS q, sum(p) AS p, (SELECT n FROM total_days) AS days FROM d
  UNION ALL
  SELECT 'matrix', m.zone, m.profile, NULL, x.c, x.q, x.p, m.days
  FROM (SELECT zone, profile, count(DISTINCT (store_id, sales_date)) AS days FROM l GROUP BY zone, profile) m
  LEFT JOIN (SELECT zone, profile, sum(c) AS c, sum(sales_quantity) AS q, sum(p) AS p FROM d GROUP BY zone, profile) x
    ON x.zone IS NOT DISTINCT FROM m.zone AND x.profile IS NOT DISTINCT FROM m.profile
  UNION ALL
  SELECT 'hierarchy', category, sub_category, NULL, sum(c), sum(sales_quantity), sum(p), (SELECT n FROM total_days) FROM d GROUP BY category, sub_category
  UNION ALL
  SELECT * FROM (SELECT 'best_sellers', item_code, item_name, row_number() OVER (ORDER BY coalesce(sum(c), 0) DESC, coalesce(sum(sales_quantity), 0) DESC, item_code) AS position,
    sum(c), sum(sales_quantity), sum(p), (SELECT n FROM total_days) FROM d GROUP BY item_code, item_name) WHERE position <= 10),
f AS (SELECT panel, label, sublabel, position, coalesce(c, 0) / 100.0 AS sales_amount, CAST(coalesce(q, 0) AS BIGINT) AS sales_quantity, coalesce(p, 0) / 100.0 AS profit, days AS storeday FROM panels)
SELECT *, sales_amount / nullif(storeday, 0) AS bpsd, sales_quantity / nullif(storeday, 0) AS upsd, profit / nullif(storeday, 0) AS gppsd,
       profit / nullif(sales_amount, 0) * 100 AS gp_pct FROM f
