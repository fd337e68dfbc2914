-- Fact rows whose non-null store or item code is not in its dimension.
SELECT 'fact_sales' AS table_name, 'fact_sales.store_id -> store_detail.store_id' AS rule,
       (SELECT count(*) FROM fact_sales f WHERE store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM store_detail d WHERE d.store_id = f.store_id)) AS violations
UNION ALL SELECT 'fact_sales', 'fact_sales.item_code -> item_detail.item_code',
       (SELECT count(*) FROM fact_sales f WHERE item_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM item_detail d WHERE d.item_code = f.item_code))
UNION ALL SELECT 'fact_inventory', 'fact_inventory.store_id -> store_detail.store_id',
       (SELECT count(*) FROM fact_inventory f WHERE store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM store_detail d WHERE d.store_id = f.store_id))
UNION ALL SELECT 'fact_inventory', 'fact_inventory.item_code -> item_detail.item_code',
       (SELECT count(*) FROM fact_inventory f WHERE item_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM item_detail d WHERE d.item_code = f.item_code))
