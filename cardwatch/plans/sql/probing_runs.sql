WITH
-- @warehouse_ctes
SELECT * FROM good_runs
