-- Growth from 2024 to 2025 of every store attribute and product tier beside the network's.
WITH s AS (SELECT store_id, min(zone) AS zone, min(profile) AS profile, min(subprofile) AS subprofile FROM store_detail GROUP BY store_id),
i AS (SELECT item_code, min(group_item) AS group_item, min(category) AS category, min(sub_category) AS sub_category FROM item_detail GROUP BY item_code),
l AS (SELECT f.*, year(sales_date) = 2025 AS cur, CAST(round(sales_amount * 100) AS BIGINT) AS cents, zone, profile, subprofile,
             group_item, category, sub_category
      FROM fact_sales f LEFT JOIN s USING (store_id) LEFT JOIN i USING (item_code)
      WHERE sales_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' AND store_id IS NOT NULL),
n AS (SELECT coalesce(sum(cents) FILTER (cur AND item_code IS NOT NULL), 0) AS c1, coalesce(sum(cents) FILTER (NOT cur AND item_code IS NOT NULL), 0) AS c0,
             count(DISTINCT (store_id, sales_date)) FILTER (cur) AS d1, count(DISTINCT (store_id, sales_date)) FILTER (NOT cur) AS d0 FROM l),
long AS (SELECT a.attribute, a.value, l.* FROM l, LATERAL (VALUES ('zone', zone), ('profile', profile), ('subprofile', subprofile),
           ('group_item', group_item), ('category', category), ('sub_category', sub_category)) a(attribute, value)),
g AS (SELECT attribute, value, count(item_code) AS sold,
             coalesce(sum(cents) FILTER (cur AND item_code IS NOT NULL), 0) AS c1, coalesce(sum(cents) FILTER (NOT cur AND item_code IS NOT NULL), 0) AS c0,
             count(DISTINCT (store_id, sales_date)) FILTER (cur) AS d1, count(DISTINCT (store_id, sales_date)) FILTER (NOT cur) AS d0
      FROM long GROUP BY attribute, value),
k AS (SELECT attribute, value, g.c1 / 100.0 AS s1, g.c0 / 100.0 AS s0,
             CASE WHEN attribute IN ('zone', 'profile', 'subprofile') THEN g.d1 ELSE n.d1 END AS d1,
             CASE WHEN attribute IN ('zone', 'profile', 'subprofile') THEN g.d0 ELSE n.d0 END AS d0, n.c1 / 100.0 AS n1, n.c0 / 100.0 AS n0
      FROM g, n WHERE sold > 0)
SELECT attribute, value, s1 AS sales_amount, s0 AS sales_amount_prior, (s1 - s0) / nullif(s0, 0) * 100 AS sales_growth_pct,
       s1 / nullif(d1, 0) AS bpsd, s0 / nullif(d0, 0) AS bpsd_prior,
       (s1 / nullif(d1, 0) - s0 / nullif(d0, 0)) / nullif(s0 / nullif(d0, 0), 0) * 100 AS bpsd_growth_pct,
       (s1 - s0) / nullif(n0, 0) * 100 AS contribution_pp,
       (s1 - s0) / nullif(s0, 0) * 100 - (n1 - n0) / nullif(n0, 0) * 100 AS vs_network_pp
FROM k
