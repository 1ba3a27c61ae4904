WITH
-- @warehouse_ctes
SELECT file_name, feed, file_dt FROM classified
WHERE feed IS NOT NULL AND file_dt IS NOT NULL AND file_name NOT IN (SELECT filename FROM load_ledger)
