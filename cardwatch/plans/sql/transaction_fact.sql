WITH
-- @warehouse_ctes
SELECT * FROM fact
