WITH
-- @warehouse_ctes
SELECT * FROM dim_accounts
