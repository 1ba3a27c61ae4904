WITH
-- @warehouse_ctes
SELECT * FROM pairs
