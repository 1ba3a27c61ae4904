WITH
-- @warehouse_ctes
SELECT f.trans_id, f.trans_date, c.client_id, c.passport_num, b.entry_dt
FROM fact f JOIN chain c USING (card_num)
JOIN blacklist b ON b.passport_num = c.passport_num AND b.entry_dt <= CAST(f.trans_date AS DATE)
