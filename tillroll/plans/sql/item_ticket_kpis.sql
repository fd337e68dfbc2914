-- Receipt KPIs per category from raw lines.
WITH lines AS (SELECT * FROM fact_sales WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND store_id IS NOT NULL), s AS (SELECT count(*) AS sd FROM (SELECT DISTINCT store_id, sales_date FROM lines)), cat AS (SELECT item_code, min(category) AS category FROM item_detail GROUP BY item_code),
x AS (SELECT l.*, cat.category FROM lines l LEFT JOIN cat USING (item_code)),
agg AS (SELECT category, count(DISTINCT (sales_date, store_id, ticket_id)) AS tickets,
          sum(CAST(round(sales_amount * 100) AS BIGINT)) / 100.0 AS sales_amount, CAST(sum(sales_quantity) AS BIGINT) AS sales_quantity
        FROM x GROUP BY category)
SELECT category, tickets, sales_amount, sales_quantity, s.sd AS storeday, tickets / NULLIF(s.sd, 0) AS tcpsd,
       sales_amount / NULLIF(tickets, 0) AS ta, sales_quantity / NULLIF(tickets, 0) AS ut
FROM agg CROSS JOIN s
