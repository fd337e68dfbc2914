-- Per store: the change in sales from 2024 to 2025, split into its causes.
WITH l AS (SELECT *, year(sales_date) AS y FROM fact_sales
           WHERE sales_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' AND store_id IS NOT NULL),
a AS (SELECT store_id,
        coalesce(sum(CASE WHEN y = 2025 AND item_code IS NOT NULL THEN CAST(round(sales_amount * 100) AS BIGINT) END), 0) / 100.0 AS s1,
        coalesce(sum(CASE WHEN y = 2024 AND item_code IS NOT NULL THEN CAST(round(sales_amount * 100) AS BIGINT) END), 0) / 100.0 AS s0,
        count(DISTINCT CASE WHEN y = 2025 THEN sales_date END) AS d1, count(DISTINCT CASE WHEN y = 2024 THEN sales_date END) AS d0,
        count(DISTINCT CASE WHEN y = 2025 THEN (sales_date, ticket_id) END) AS k1,
        count(DISTINCT CASE WHEN y = 2024 THEN (sales_date, ticket_id) END) AS k0
      FROM l GROUP BY store_id),
b AS (SELECT *, CASE WHEN d0 = 0 THEN 'new' WHEN d1 = 0 THEN 'closed' ELSE 'comparable' END AS status FROM a)
SELECT store_id, status, s1 AS sales_amount, s0 AS sales_amount_prior, s1 - s0 AS sales_change,
       CASE WHEN status = 'comparable' THEN 0.0 ELSE s1 - s0 END AS network_effect,
       CASE WHEN status = 'comparable' THEN (d1 - d0) * s0 / d0 ELSE 0.0 END AS days_effect,
       CASE WHEN status = 'comparable' THEN (k1 / d1 - k0 / d0) * d1 * s0 / k0 ELSE 0.0 END AS traffic_effect,
       CASE WHEN status = 'comparable' THEN (s1 / k1 - s0 / k0) * k1 ELSE 0.0 END AS basket_effect
FROM b
