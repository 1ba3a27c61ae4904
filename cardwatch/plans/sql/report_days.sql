WITH
-- @warehouse_ctes
SELECT DISTINCT file_dt AS report_day FROM good_files WHERE feed = 'transactions'
