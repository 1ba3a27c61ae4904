WITH
-- @warehouse_ctes
SELECT file_name, feed, delimiter, missing, extra, complete FROM headers
