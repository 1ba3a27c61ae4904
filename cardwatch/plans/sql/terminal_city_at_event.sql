WITH
-- @warehouse_ctes
SELECT t.trans_id, t.trans_date, t.terminal, h.terminal_city AS city, h.terminal_id IS NOT NULL AS matched
FROM fact t LEFT JOIN history h
  ON h.terminal_id = t.terminal AND h.deleted_flg = 0 AND t.trans_date BETWEEN h.effective_from AND h.effective_to
