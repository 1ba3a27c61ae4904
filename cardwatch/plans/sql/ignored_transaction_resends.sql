WITH
-- @warehouse_ctes
SELECT r.file_name, r.line_no, r.trans_id, f.file_name AS first_file_name, f.line_no AS first_line_no,
       (r.trans_date IS DISTINCT FROM f.trans_date OR r.card_num IS DISTINCT FROM f.card_num
        OR r.oper_type IS DISTINCT FROM f.oper_type OR r.amt IS DISTINCT FROM f.amt
        OR r.oper_result IS DISTINCT FROM f.oper_result OR r.terminal IS DISTINCT FROM f.terminal) AS differs
FROM (SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY file_dt, file_name, line_no) AS k
      FROM checked WHERE reason IS NULL) r
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY file_dt, file_name, line_no) AS k
      FROM checked WHERE reason IS NULL) WHERE k = 1) f ON f.trans_id = r.trans_id
WHERE r.k > 1
