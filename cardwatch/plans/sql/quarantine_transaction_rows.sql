WITH
-- @warehouse_ctes
SELECT file_name, line_no, raw_trans_id, raw_trans_date, reason FROM checked WHERE reason IS NOT NULL
