-- Each listed store's open days in January 2025.
WITH life AS (SELECT store_id, min(openstoredate) AS o,
                 CASE WHEN count(*) FILTER (WHERE closestoredate IS NULL) > 0 THEN NULL ELSE max(closestoredate) END AS c
          FROM store_detail GROUP BY store_id),
lifedays AS (SELECT store_id, CAST(greatest(0, datediff('day', greatest(o, DATE '2025-01-01'), least(coalesce(c, DATE '2025-01-31'), DATE '2025-01-31')) + 1) AS BIGINT) AS storeday FROM life)
SELECT store_id, storeday FROM lifedays
