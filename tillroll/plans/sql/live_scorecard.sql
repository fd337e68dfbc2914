-- Per month and store: activity, sales and missing best sellers, over all lines.
WITH l AS (SELECT *, CAST(date_trunc('month', sales_date) AS DATE) AS m, CAST(round(sales_amount * 100) AS BIGINT) AS c, CAST(round(profit * 100) AS BIGINT) AS p
           FROM fact_sales WHERE sales_date IS NOT NULL AND store_id IS NOT NULL),
cat AS (SELECT item_code, min(category) AS category FROM item_detail GROUP BY item_code),
sd AS (SELECT m, store_id, count(DISTINCT sales_date) AS days, count(DISTINCT (sales_date, ticket_id)) AS tickets,
         coalesce(sum(c) FILTER (item_code IS NOT NULL), 0) / 100.0 AS s, CAST(coalesce(sum(sales_quantity) FILTER (item_code IS NOT NULL), 0) AS BIGINT) AS q,
         coalesce(sum(p) FILTER (item_code IS NOT NULL), 0) / 100.0 AS p FROM l GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY m, category ORDER BY c DESC NULLS LAST, q DESC NULLS LAST) AS rank FROM (
        SELECT m, item_code, sum(c) AS c, sum(sales_quantity) AS q FROM l WHERE item_code IS NOT NULL GROUP BY 1, 2) LEFT JOIN cat USING (item_code)),
own AS (SELECT m, store_id, item_code, sum(c) AS c FROM l WHERE item_code IS NOT NULL GROUP BY 1, 2, 3),
inv AS (SELECT CAST(date_trunc('month', sales_date) AS DATE) AS m, store_id, item_code, sum(order_quantity) AS o, max(stock_quantity) AS k FROM fact_inventory GROUP BY 1, 2, 3),
missing AS (SELECT sd.m, sd.store_id, count(*) AS n FROM sd JOIN r ON r.m = sd.m AND rank <= 10
  LEFT JOIN own ON own.m = sd.m AND own.store_id = sd.store_id AND own.item_code = r.item_code
  LEFT JOIN inv ON inv.m = sd.m AND inv.store_id = sd.store_id AND inv.item_code = r.item_code
  WHERE NOT coalesce(own.c > 0, false) AND NOT coalesce(o > 0, false) AND NOT coalesce(k > 0, false) GROUP BY 1, 2)
SELECT m AS month, store_id, days AS storeday, tickets, s AS sales_amount, q AS sales_quantity, p AS profit, s / days AS bpsd, s / tickets AS ta,
       p / nullif(s, 0) * 100 AS gp_pct, coalesce(n, 0) AS missing_items FROM sd LEFT JOIN missing USING (m, store_id)
