WITH
-- @warehouse_ctes
SELECT p.trans_date2 AS event_dt, c.passport_num AS passport, c.fio, c.phone,
       'Операции в разных городах в течение часа' AS event_type, TIMESTAMP '2025-10-01 00:00:00' AS report_dt
FROM pairs p JOIN chain c USING (card_num)
WHERE CAST(p.trans_date2 AS DATE) IN (SELECT d FROM days)
