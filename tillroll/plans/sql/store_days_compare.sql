-- Observed and lifespan days side by side.
WITH lines AS (SELECT * FROM fact_sales WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND store_id IS NOT NULL), life AS (SELECT store_id, min(openstoredate) AS o,
                 CASE WHEN count(*) FILTER (WHERE closestoredate IS NULL) > 0 THEN NULL ELSE max(closestoredate) END AS c
          FROM store_detail GROUP BY store_id),
lifedays AS (SELECT store_id, CAST(greatest(0, datediff('day', greatest(o, DATE '2025-01-01'), least(coalesce(c, DATE '2025-01-31'), DATE '2025-01-31')) + 1) AS BIGINT) AS storeday FROM life),
obs AS (SELECT store_id, count(DISTINCT sales_date) AS d FROM lines GROUP BY store_id)
SELECT coalesce(obs.store_id, lifedays.store_id) AS store_id, CAST(coalesce(obs.d, 0) AS BIGINT) AS observed_days,
       lifedays.storeday AS lifespan_days, lifedays.storeday - coalesce(obs.d, 0) AS gap_days
FROM obs FULL JOIN lifedays ON obs.store_id = lifedays.store_id
