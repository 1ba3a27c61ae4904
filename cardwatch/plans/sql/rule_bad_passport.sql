WITH
-- @warehouse_ctes
SELECT t.trans_date AS event_dt, c.passport_num AS passport, c.fio, c.phone,
       'Просроченный или заблокированный паспорт' AS event_type, TIMESTAMP '2025-10-01 00:00:00' AS report_dt
FROM day_tx t JOIN chain c USING (card_num)
LEFT JOIN blacklist b ON b.passport_num = c.passport_num AND b.entry_dt <= t.d
WHERE b.passport_num IS NOT NULL OR (c.passport_valid_to IS NOT NULL AND t.d > c.passport_valid_to)
