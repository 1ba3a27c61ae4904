WITH
-- @warehouse_ctes
SELECT * FROM history
