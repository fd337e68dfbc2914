-- Orders summed and the largest stock per store and SKU over January 2025 snapshots.
SELECT store_id, item_code, CAST(sum(order_quantity) AS BIGINT) AS order_quantity,
       CAST(max(stock_quantity) AS BIGINT) AS stock_quantity
FROM fact_inventory WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' GROUP BY store_id, item_code
