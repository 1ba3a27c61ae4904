WITH
-- @warehouse_ctes
SELECT passport_num, entry_dt, arg_min(file_name, (file_dt, file_name)) AS file_name, min(file_dt) AS file_dt
FROM (SELECT b.passport_num, CAST(b.entry_dt AS DATE) AS entry_dt, b.file_name, g.file_dt
      FROM (SELECT DISTINCT * FROM blacklist_entries) b
      JOIN good_files g ON g.file_name = b.file_name AND g.feed = 'passport_blacklist'
      WHERE b.passport_num IS NOT NULL AND b.entry_dt IS NOT NULL)
GROUP BY passport_num, entry_dt
