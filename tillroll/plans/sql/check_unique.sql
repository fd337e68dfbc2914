-- Key values held by two or more rows.
SELECT 'store_detail' AS table_name, 'unique(store_id)' AS rule,
       (SELECT count(*) FROM (SELECT store_id FROM store_detail WHERE store_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'item_detail', 'unique(item_code)',
       (SELECT count(*) FROM (SELECT item_code FROM item_detail WHERE item_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fact_inventory', 'unique(sales_date, store_id, item_code)',
       (SELECT count(*) FROM (SELECT sales_date, store_id, item_code FROM fact_inventory
        WHERE sales_date IS NOT NULL AND store_id IS NOT NULL AND item_code IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1))
