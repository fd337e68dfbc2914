-- Missing best sellers of January 2025 from accepted lines only, with projected revenue.
WITH st AS (SELECT store_id, min(zone) AS zone FROM store_detail GROUP BY store_id),
it AS (SELECT item_code, min(category) AS category, min(item_name) AS item_name FROM item_detail GROUP BY item_code),
l AS (SELECT f.* FROM fact_sales f SEMI JOIN st USING (store_id) SEMI JOIN it USING (item_code)
      WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND ticket_id IS NOT NULL
        AND sales_quantity IS NOT NULL AND sales_amount IS NOT NULL AND profit IS NOT NULL),
s AS (SELECT store_id, count(DISTINCT sales_date) AS days FROM l GROUP BY store_id),
r AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY c DESC, q DESC) AS rank FROM (
        SELECT item_code, sum(CAST(round(sales_amount * 100) AS BIGINT)) AS c, sum(sales_quantity) AS q FROM l GROUP BY item_code) JOIN it USING (item_code)),
own AS (SELECT store_id, item_code, sum(CAST(round(sales_amount * 100) AS BIGINT)) AS c FROM l GROUP BY 1, 2),
inv AS (SELECT store_id, item_code, sum(order_quantity) AS o, max(stock_quantity) AS k FROM fact_inventory
        WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' GROUP BY 1, 2)
SELECT DATE '2025-01-01' AS from_date, DATE '2025-01-31' AS to_date, s.store_id, zone, r.category, CAST(rank AS BIGINT) AS rank, r.item_code, item_name,
       r.c / 100.0 / (SELECT sum(days) FROM s) AS bpsd, days AS storeday, r.c / 100.0 / (SELECT sum(days) FROM s) * days AS uplift
FROM s JOIN r ON rank <= 10 JOIN st ON st.store_id = s.store_id
LEFT JOIN own ON own.store_id = s.store_id AND own.item_code = r.item_code
LEFT JOIN inv ON inv.store_id = s.store_id AND inv.item_code = r.item_code
WHERE NOT coalesce(own.c > 0, false) AND NOT coalesce(o > 0, false) AND NOT coalesce(k > 0, false)
