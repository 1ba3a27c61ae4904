WITH
-- @warehouse_ctes
SELECT file_name, feed, file_dt, feed IS NOT NULL AND file_dt IS NOT NULL AS accepted FROM classified
