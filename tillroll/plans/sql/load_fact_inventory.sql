-- The fact_inventory table as loaded: every input row unchanged.
SELECT * FROM fact_inventory
