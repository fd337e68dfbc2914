-- Velocity at every product tier; level is the grouping id.
WITH lines AS (SELECT * FROM fact_sales WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND store_id IS NOT NULL), s AS (SELECT count(*) AS sd FROM (SELECT DISTINCT store_id, sales_date FROM lines)),
tiers AS (SELECT item_code, min(group_item) AS group_item, min(category) AS category, min(sub_category) AS sub_category
          FROM item_detail GROUP BY item_code),
x AS (SELECT l.*, t.group_item, t.category, t.sub_category FROM lines l LEFT JOIN tiers t USING (item_code)
      WHERE l.item_code IS NOT NULL),
agg AS (SELECT group_item, category, sub_category, item_code,
               CAST(grouping(group_item, category, sub_category, item_code) AS BIGINT) AS level,
               sum(CAST(round(sales_amount * 100) AS BIGINT)) / 100.0 AS sales_amount, CAST(sum(sales_quantity) AS BIGINT) AS sales_quantity,
               sum(CAST(round(profit * 100) AS BIGINT)) / 100.0 AS profit
        FROM x GROUP BY ROLLUP (group_item, category, sub_category, item_code) HAVING count(*) > 0)
SELECT agg.*, s.sd AS storeday, sales_amount / NULLIF(s.sd, 0) AS bpsd, sales_quantity / NULLIF(s.sd, 0) AS upsd,
  profit / NULLIF(s.sd, 0) AS gppsd, profit / NULLIF(sales_amount, 0) * 100 AS gp_pct FROM agg CROSS JOIN s
