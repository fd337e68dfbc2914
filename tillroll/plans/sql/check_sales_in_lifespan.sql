-- Per listed store, lines dated before opening or after closing.
WITH life AS (SELECT store_id, min(openstoredate) AS o,
                     CASE WHEN count(*) FILTER (WHERE closestoredate IS NULL) > 0 THEN NULL ELSE max(closestoredate) END AS c
              FROM store_detail GROUP BY store_id),
bad AS (SELECT f.store_id, f.sales_date, f.sales_date < life.o AS before_open,
               life.c IS NOT NULL AND f.sales_date > life.c AS after_close
        FROM fact_sales f JOIN life USING (store_id) WHERE f.sales_date IS NOT NULL)
SELECT store_id, count(*) FILTER (WHERE before_open) AS lines_before_open,
       count(*) FILTER (WHERE after_close) AS lines_after_close, min(sales_date) AS first_date, max(sales_date) AS last_date
FROM bad WHERE before_open OR after_close GROUP BY store_id
