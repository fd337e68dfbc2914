-- The audit of the six star tables: rows, nulls in required columns, and whether all six were published.
WITH d AS (SELECT sales_date, store_id, sum(sales_amount) AS total_sales_amount, count(DISTINCT ticket_id) AS total_transaction_count
           FROM fact_sales WHERE sales_date IS NOT NULL AND store_id IS NOT NULL GROUP BY sales_date, store_id),
i AS (SELECT sales_date, store_id, item_code, time_range, sum(sales_quantity) AS sales_quantity, sum(sales_amount) AS sales_amount,
             sum(profit) AS profit
      FROM fact_sales WHERE sales_date IS NOT NULL AND store_id IS NOT NULL AND item_code IS NOT NULL
      GROUP BY sales_date, store_id, item_code, time_range),
r AS (
  SELECT 'store_detail' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE store_id IS NULL) + count(*) FILTER (WHERE storename IS NULL) + count(*) FILTER (WHERE zone IS NULL) + count(*) FILTER (WHERE profile IS NULL) + count(*) FILTER (WHERE openstoredate IS NULL) AS null_violations FROM store_detail
  UNION ALL SELECT 'item_detail' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE item_code IS NULL) + count(*) FILTER (WHERE item_name IS NULL) + count(*) FILTER (WHERE group_item IS NULL) + count(*) FILTER (WHERE category IS NULL) AS null_violations FROM item_detail
  UNION ALL SELECT 'fact_sales' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE ticket_id IS NULL) + count(*) FILTER (WHERE sales_date IS NULL) + count(*) FILTER (WHERE store_id IS NULL) + count(*) FILTER (WHERE item_code IS NULL) + count(*) FILTER (WHERE sales_quantity IS NULL) + count(*) FILTER (WHERE sales_amount IS NULL) + count(*) FILTER (WHERE profit IS NULL) AS null_violations FROM fact_sales
  UNION ALL SELECT 'fact_inventory' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE sales_date IS NULL) + count(*) FILTER (WHERE store_id IS NULL) + count(*) FILTER (WHERE item_code IS NULL) AS null_violations FROM fact_inventory
  UNION ALL SELECT 'sales_by_date_store' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE sales_date IS NULL) + count(*) FILTER (WHERE store_id IS NULL) + count(*) FILTER (WHERE total_sales_amount IS NULL) + count(*) FILTER (WHERE total_transaction_count IS NULL) AS null_violations FROM d
  UNION ALL SELECT 'sales_by_time_range_date_store_item' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE sales_date IS NULL) + count(*) FILTER (WHERE store_id IS NULL) + count(*) FILTER (WHERE item_code IS NULL) + count(*) FILTER (WHERE sales_quantity IS NULL) + count(*) FILTER (WHERE sales_amount IS NULL) + count(*) FILTER (WHERE profit IS NULL) AS null_violations FROM i)
SELECT table_name, row_count, null_violations, (SELECT sum(null_violations) FROM r) = 0 AS published FROM r
