-- KPIs by zone x profile with subtotals; level is the grouping id.
WITH lines AS (SELECT * FROM fact_sales WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND store_id IS NOT NULL), zn AS (SELECT store_id, min(zone) AS zone, min(profile) AS profile FROM store_detail GROUP BY store_id),
x AS (SELECT l.*, zn.zone, zn.profile FROM lines l LEFT JOIN zn USING (store_id)),
agg AS (SELECT zone, profile, CAST(grouping(zone, profile) AS BIGINT) AS level,
          coalesce(sum(CASE WHEN item_code IS NOT NULL THEN CAST(round(sales_amount * 100) AS BIGINT) END), 0) / 100.0 AS sales_amount,
          CAST(coalesce(sum(CASE WHEN item_code IS NOT NULL THEN sales_quantity END), 0) AS BIGINT) AS sales_quantity,
          coalesce(sum(CASE WHEN item_code IS NOT NULL THEN CAST(round(profit * 100) AS BIGINT) END), 0) / 100.0 AS profit,
          count(DISTINCT (store_id, sales_date)) AS storeday,
          count(DISTINCT (sales_date, store_id, ticket_id)) AS tickets
        FROM x GROUP BY CUBE (zone, profile) HAVING count(*) > 0)
SELECT *, sales_amount / NULLIF(storeday, 0) AS bpsd, sales_quantity / NULLIF(storeday, 0) AS upsd,
  tickets / NULLIF(storeday, 0) AS tcpsd, profit / NULLIF(storeday, 0) AS gppsd,
  sales_amount / NULLIF(tickets, 0) AS ta, sales_quantity / NULLIF(tickets, 0) AS ut,
  profit / NULLIF(sales_amount, 0) * 100 AS gp_pct FROM agg
