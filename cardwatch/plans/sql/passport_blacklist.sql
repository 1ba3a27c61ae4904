WITH
-- @warehouse_ctes
SELECT * FROM blacklist
