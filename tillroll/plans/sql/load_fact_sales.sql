-- The fact_sales table as loaded: every input row unchanged.
SELECT * FROM fact_sales
