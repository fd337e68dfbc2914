-- Lines that break a declared rule, with the first rule broken.
WITH x AS (SELECT f.*, CASE
    WHEN sales_date IS NULL OR store_id IS NULL OR item_code IS NULL OR sales_quantity IS NULL
         OR sales_amount IS NULL OR profit IS NULL THEN 'null_required'
    WHEN NOT EXISTS (SELECT 1 FROM store_detail d WHERE d.store_id = f.store_id) THEN 'unknown_store'
    WHEN NOT EXISTS (SELECT 1 FROM item_detail d WHERE d.item_code = f.item_code) THEN 'unknown_item' END AS reason
  FROM fact_sales f)
SELECT * FROM x WHERE reason IS NOT NULL
