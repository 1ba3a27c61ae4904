WITH
-- @warehouse_ctes
SELECT file_name, line_no, trans_id, trans_date, file_dt,
       CAST(file_dt - CAST(trans_date AS DATE) AS INTEGER) AS days_late
FROM checked WHERE reason IS NULL AND CAST(trans_date AS DATE) <> file_dt
