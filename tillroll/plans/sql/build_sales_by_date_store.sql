-- Daily store summary from all lines.
SELECT sales_date, store_id, sum(CAST(round(sales_amount * 100) AS BIGINT)) / 100.0 AS total_sales_amount,
       count(DISTINCT ticket_id) AS total_transaction_count
FROM fact_sales WHERE sales_date IS NOT NULL AND store_id IS NOT NULL GROUP BY sales_date, store_id
