WITH
-- @warehouse_ctes
SELECT t.trans_date AS event_dt, c.passport_num AS passport, c.fio, c.phone,
       'Операция при недействующем договоре' AS event_type, TIMESTAMP '2025-10-01 00:00:00' AS report_dt
FROM day_tx t JOIN chain c USING (card_num)
WHERE c.valid_to IS NOT NULL AND t.d > c.valid_to
