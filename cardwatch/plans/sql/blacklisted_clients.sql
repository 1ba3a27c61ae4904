WITH
-- @warehouse_ctes
SELECT l.client_id, l.passport_num, min(b.entry_dt) AS first_entry_dt, count(DISTINCT b.entry_dt) AS entries
FROM dim_clients l JOIN blacklist b ON b.passport_num = l.passport_num GROUP BY l.client_id, l.passport_num
