-- Missing best sellers of January 2025 paired, per store and category, with the carried items that sold least.
WITH l AS (SELECT *, CAST(round(sales_amount * 100) AS BIGINT) AS c FROM fact_sales
           WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND store_id IS NOT NULL),
inv AS (SELECT store_id, item_code, sum(order_quantity) AS o, max(stock_quantity) AS q FROM fact_inventory
        WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' GROUP BY 1, 2),
cat AS (SELECT item_code, min(category) AS category FROM item_detail GROUP BY 1),
sd AS (SELECT store_id, count(DISTINCT sales_date) AS days FROM l GROUP BY 1),
si AS (SELECT store_id, item_code, sum(c) AS c FROM l WHERE item_code IS NOT NULL GROUP BY 1, 2),
top AS (SELECT item_code, category, c / 100.0 / (SELECT sum(days) FROM sd) AS bpsd,
               rank() OVER (PARTITION BY category ORDER BY c DESC NULLS LAST, u DESC NULLS LAST) AS r
        FROM (SELECT item_code, sum(c) AS c, sum(sales_quantity) AS u FROM l WHERE item_code IS NOT NULL GROUP BY 1) LEFT JOIN cat USING (item_code)
        QUALIFY r <= 10),
adds AS (SELECT sd.store_id, top.category, top.item_code, bpsd * days AS uplift,
                row_number() OVER (PARTITION BY sd.store_id, top.category ORDER BY r, top.item_code) AS position
         FROM sd CROSS JOIN top LEFT JOIN si USING (store_id, item_code) LEFT JOIN inv USING (store_id, item_code)
         WHERE top.category IS NOT NULL AND NOT coalesce(si.c > 0, false) AND NOT coalesce(o > 0, false) AND NOT coalesce(q > 0, false)),
drops AS (SELECT store_id, category, item_code, coalesce(c, 0) / 100.0 AS amount,
                 row_number() OVER (PARTITION BY store_id, category ORDER BY coalesce(c, 0), item_code) AS position
          FROM si FULL JOIN (SELECT store_id, item_code FROM inv WHERE q > 0) USING (store_id, item_code) JOIN cat USING (item_code)
          WHERE category IS NOT NULL AND item_code NOT IN (SELECT item_code FROM top))
SELECT store_id, category, position, a.item_code AS add_item_code, uplift, d.item_code AS drop_item_code, amount AS drop_sales_amount, uplift - amount AS gain
FROM adds a JOIN drops d USING (store_id, category, position) WHERE uplift > amount
