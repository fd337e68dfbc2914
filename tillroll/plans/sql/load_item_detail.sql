-- The item_detail table as loaded: every input row unchanged.
SELECT * FROM item_detail
