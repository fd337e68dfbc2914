-- What became, a month later, of every best seller flagged as missing from January to November 2025.
WITH l AS (SELECT *, CAST(date_trunc('month', sales_date) AS DATE) AS m, CAST(round(sales_amount * 100) AS BIGINT) AS c FROM fact_sales
           WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND store_id IS NOT NULL),
cat AS (SELECT item_code, min(category) AS category FROM item_detail GROUP BY item_code),
sd AS (SELECT m, store_id, count(DISTINCT sales_date) AS days FROM l GROUP BY 1, 2),
net AS (SELECT m, sum(days) AS days FROM sd GROUP BY m),
r AS (SELECT *, rank() OVER (PARTITION BY m, category ORDER BY c DESC NULLS LAST, q DESC NULLS LAST) AS rank FROM (
        SELECT m, item_code, sum(c) AS c, sum(sales_quantity) AS q FROM l WHERE item_code IS NOT NULL GROUP BY 1, 2) LEFT JOIN cat USING (item_code)),
own AS (SELECT m, store_id, item_code, sum(c) AS c FROM l WHERE item_code IS NOT NULL GROUP BY 1, 2, 3),
inv AS (SELECT CAST(date_trunc('month', sales_date) AS DATE) AS m, store_id, item_code, sum(order_quantity) AS o, max(stock_quantity) AS k
        FROM fact_inventory WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1, 2, 3),
flagged AS (SELECT sd.m, CAST(sd.m + INTERVAL 1 MONTH AS DATE) AS nm, sd.store_id, r.category, r.item_code, r.c / 100.0 / net.days * sd.days AS uplift
  FROM sd JOIN r ON r.m = sd.m AND rank <= 10 JOIN net ON net.m = sd.m
  LEFT JOIN own ON own.m = sd.m AND own.store_id = sd.store_id AND own.item_code = r.item_code
  LEFT JOIN inv ON inv.m = sd.m AND inv.store_id = sd.store_id AND inv.item_code = r.item_code
  WHERE sd.m < DATE '2025-12-01' AND NOT coalesce(own.c > 0, false) AND NOT coalesce(o > 0, false) AND NOT coalesce(k > 0, false))
SELECT f.m AS from_date, last_day(f.m) AS to_date, f.store_id, category, f.item_code, uplift, coalesce(sd.days, 0) AS next_storeday,
       own.c / 100.0 AS next_sales_amount, CAST(o AS BIGINT) AS next_order_quantity, CAST(k AS BIGINT) AS next_stock_quantity,
       CASE WHEN own.c > 0 THEN 'sold' WHEN o > 0 OR k > 0 THEN 'restocked' WHEN sd.days IS NULL THEN 'store inactive' ELSE 'still missing' END AS outcome
FROM flagged f LEFT JOIN sd ON sd.m = f.nm AND sd.store_id = f.store_id
LEFT JOIN own ON own.m = f.nm AND own.store_id = f.store_id AND own.item_code = f.item_code
LEFT JOIN inv ON inv.m = f.nm AND inv.store_id = f.store_id AND inv.item_code = f.item_code
