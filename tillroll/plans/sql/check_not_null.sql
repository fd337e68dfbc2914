-- Nulls in every required column of the four input tables.
SELECT 'store_detail' AS table_name, 'store_id' AS rule, count(*) FILTER (WHERE store_id IS NULL) AS violations FROM store_detail
UNION ALL SELECT 'store_detail', 'storename', count(*) FILTER (WHERE storename IS NULL) FROM store_detail
UNION ALL SELECT 'store_detail', 'zone', count(*) FILTER (WHERE zone IS NULL) FROM store_detail
UNION ALL SELECT 'store_detail', 'profile', count(*) FILTER (WHERE profile IS NULL) FROM store_detail
UNION ALL SELECT 'store_detail', 'openstoredate', count(*) FILTER (WHERE openstoredate IS NULL) FROM store_detail
UNION ALL SELECT 'item_detail', 'item_code', count(*) FILTER (WHERE item_code IS NULL) FROM item_detail
UNION ALL SELECT 'item_detail', 'item_name', count(*) FILTER (WHERE item_name IS NULL) FROM item_detail
UNION ALL SELECT 'item_detail', 'group_item', count(*) FILTER (WHERE group_item IS NULL) FROM item_detail
UNION ALL SELECT 'item_detail', 'category', count(*) FILTER (WHERE category IS NULL) FROM item_detail
UNION ALL SELECT 'fact_sales', 'ticket_id', count(*) FILTER (WHERE ticket_id IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'sales_date', count(*) FILTER (WHERE sales_date IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'store_id', count(*) FILTER (WHERE store_id IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'item_code', count(*) FILTER (WHERE item_code IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'sales_quantity', count(*) FILTER (WHERE sales_quantity IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'sales_amount', count(*) FILTER (WHERE sales_amount IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'profit', count(*) FILTER (WHERE profit IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_inventory', 'sales_date', count(*) FILTER (WHERE sales_date IS NULL) FROM fact_inventory
UNION ALL SELECT 'fact_inventory', 'store_id', count(*) FILTER (WHERE store_id IS NULL) FROM fact_inventory
UNION ALL SELECT 'fact_inventory', 'item_code', count(*) FILTER (WHERE item_code IS NULL) FROM fact_inventory
