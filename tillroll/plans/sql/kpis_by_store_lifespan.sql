-- Per listed store: velocity over its open days.
WITH life AS (SELECT store_id, min(openstoredate) AS o,
                 CASE WHEN count(*) FILTER (WHERE closestoredate IS NULL) > 0 THEN NULL ELSE max(closestoredate) END AS c
          FROM store_detail GROUP BY store_id),
lifedays AS (SELECT store_id, CAST(greatest(0, datediff('day', greatest(o, DATE '2025-01-01'), least(coalesce(c, DATE '2025-01-31'), DATE '2025-01-31')) + 1) AS BIGINT) AS storeday FROM life),
lines AS (SELECT * FROM fact_sales WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND item_code IS NOT NULL),
agg AS (SELECT store_id, sum(CAST(round(sales_amount * 100) AS BIGINT)) AS c, sum(sales_quantity) AS q, sum(CAST(round(profit * 100) AS BIGINT)) AS p
        FROM lines GROUP BY store_id),
y AS (SELECT lifedays.store_id, coalesce(agg.c, 0) / 100.0 AS sales_amount,
             CAST(coalesce(agg.q, 0) AS BIGINT) AS sales_quantity, coalesce(agg.p, 0) / 100.0 AS profit,
             lifedays.storeday
      FROM lifedays LEFT JOIN agg USING (store_id))
SELECT *, sales_amount / NULLIF(storeday, 0) AS bpsd, sales_quantity / NULLIF(storeday, 0) AS upsd,
  profit / NULLIF(storeday, 0) AS gppsd, profit / NULLIF(sales_amount, 0) * 100 AS gp_pct FROM y
