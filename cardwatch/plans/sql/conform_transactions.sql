WITH
-- @warehouse_ctes
SELECT file_name, file_dt, line_no, trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal FROM checked
