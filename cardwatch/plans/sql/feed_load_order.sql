WITH
-- @warehouse_ctes
SELECT file_name, feed, file_dt,
       row_number() OVER (ORDER BY CASE WHEN feed = 'transactions' THEN 1 ELSE 0 END, file_dt, feed, file_name) AS load_rank
FROM classified
WHERE feed IS NOT NULL AND file_dt IS NOT NULL AND file_name NOT IN (SELECT filename FROM load_ledger)
