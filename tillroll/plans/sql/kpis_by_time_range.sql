-- Velocity per time block over all the network's store-days.
WITH lines AS (SELECT * FROM fact_sales WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND store_id IS NOT NULL), s AS (SELECT count(*) AS sd FROM (SELECT DISTINCT store_id, sales_date FROM lines)),
agg AS (SELECT time_range, sum(CAST(round(sales_amount * 100) AS BIGINT)) / 100.0 AS sales_amount,
          CAST(sum(sales_quantity) AS BIGINT) AS sales_quantity, sum(CAST(round(profit * 100) AS BIGINT)) / 100.0 AS profit
        FROM lines WHERE item_code IS NOT NULL GROUP BY time_range)
SELECT agg.*, s.sd AS storeday, sales_amount / NULLIF(s.sd, 0) AS bpsd, sales_quantity / NULLIF(s.sd, 0) AS upsd,
  profit / NULLIF(s.sd, 0) AS gppsd, profit / NULLIF(sales_amount, 0) * 100 AS gp_pct FROM agg CROSS JOIN s
