-- Every line with store and item attributes.
WITH s AS (SELECT store_id, min(zone) AS zone, min(profile) AS profile, min(subprofile) AS subprofile FROM store_detail GROUP BY store_id),
i AS (SELECT item_code, min(group_item) AS group_item, min(category) AS category, min(sub_category) AS sub_category,
             min(item_name) AS item_name FROM item_detail GROUP BY item_code)
SELECT f.ticket_id, f.time_range, f.sales_date, f.store_id, f.item_code, f.payment, f.sales_quantity, f.sales_amount, f.profit,
       s.zone, s.profile, s.subprofile, i.group_item, i.category, i.sub_category, i.item_name
FROM fact_sales f LEFT JOIN s ON s.store_id = f.store_id LEFT JOIN i ON i.item_code = f.item_code
