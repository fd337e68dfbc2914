-- Recorded profit beside the one recomputed from catalogue cost.
WITH c AS (SELECT item_code, min(unit_cost) AS unit_cost FROM item_detail GROUP BY item_code)
SELECT ticket_id, sales_date, store_id, item_code, sales_quantity, sales_amount, profit, c.unit_cost,
       sales_amount - sales_quantity * c.unit_cost AS profit_calc
FROM fact_sales LEFT JOIN c USING (item_code)
