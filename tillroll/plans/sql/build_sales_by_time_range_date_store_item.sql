-- Item summary from all lines.
SELECT sales_date, store_id, item_code, time_range, CAST(sum(sales_quantity) AS BIGINT) AS sales_quantity,
       sum(CAST(round(sales_amount * 100) AS BIGINT)) / 100.0 AS sales_amount, sum(CAST(round(profit * 100) AS BIGINT)) / 100.0 AS profit
FROM fact_sales WHERE sales_date IS NOT NULL AND store_id IS NOT NULL AND item_code IS NOT NULL
GROUP BY sales_date, store_id, item_code, time_range
