-- Snapshot keys sent more than once, and whether repeats disagree.
SELECT sales_date, store_id, item_code, count(*) AS row_count,
       count(DISTINCT (order_quantity, stock_quantity)) AS versions,
       count(DISTINCT (order_quantity, stock_quantity)) > 1 AS conflicting
FROM fact_inventory GROUP BY sales_date, store_id, item_code HAVING count(*) > 1
