-- The store_detail table as loaded: every input row unchanged.
SELECT * FROM store_detail
