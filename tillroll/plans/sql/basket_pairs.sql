-- Items bought together in January 2025.
WITH b AS (SELECT DISTINCT sales_date, store_id, ticket_id, item_code FROM fact_sales
           WHERE sales_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND store_id IS NOT NULL AND item_code IS NOT NULL AND sales_quantity > 0),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT sales_date, store_id, ticket_id FROM b)),
i AS (SELECT item_code, count(*) AS receipts FROM b GROUP BY item_code),
p AS (SELECT x.item_code AS item_code_a, y.item_code AS item_code_b, count(*) AS receipts_both
      FROM b x JOIN b y ON x.sales_date = y.sales_date AND x.store_id = y.store_id AND x.ticket_id IS NOT DISTINCT FROM y.ticket_id AND x.item_code < y.item_code
      GROUP BY 1, 2)
SELECT item_code_a, item_code_b, receipts_both, a.receipts AS receipts_a, c.receipts AS receipts_b,
       CAST(receipts_both AS DOUBLE) * n / (CAST(a.receipts AS DOUBLE) * c.receipts) AS lift
FROM p JOIN i a ON a.item_code = item_code_a JOIN i c ON c.item_code = item_code_b, n
