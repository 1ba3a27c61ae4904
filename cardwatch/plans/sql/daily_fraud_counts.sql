WITH
-- @warehouse_ctes
SELECT CAST(event_dt AS DATE) AS day, event_type, count(*) AS hits, count(DISTINCT passport) AS passports FROM (
SELECT t.trans_date AS event_dt, c.passport_num AS passport, c.fio, c.phone,
       'Просроченный или заблокированный паспорт' AS event_type, TIMESTAMP '2025-10-01 00:00:00' AS report_dt
FROM day_tx t JOIN chain c USING (card_num)
LEFT JOIN blacklist b ON b.passport_num = c.passport_num AND b.entry_dt <= t.d
WHERE b.passport_num IS NOT NULL OR (c.passport_valid_to IS NOT NULL AND t.d > c.passport_valid_to)
UNION ALL
SELECT t.trans_date AS event_dt, c.passport_num AS passport, c.fio, c.phone,
       'Операция при недействующем договоре' AS event_type, TIMESTAMP '2025-10-01 00:00:00' AS report_dt
FROM day_tx t JOIN chain c USING (card_num)
WHERE c.valid_to IS NOT NULL AND t.d > c.valid_to
UNION ALL
SELECT p.trans_date2 AS event_dt, c.passport_num AS passport, c.fio, c.phone,
       'Операции в разных городах в течение часа' AS event_type, TIMESTAMP '2025-10-01 00:00:00' AS report_dt
FROM pairs p JOIN chain c USING (card_num)
WHERE CAST(p.trans_date2 AS DATE) IN (SELECT d FROM days)
UNION ALL
SELECT f.trans_date AS event_dt, c.passport_num AS passport, c.fio, c.phone,
       'Подбор суммы' AS event_type, TIMESTAMP '2025-10-01 00:00:00' AS report_dt
FROM good_runs g JOIN fact f ON f.card_num = g.card_num AND f.trans_date = g.run_end
JOIN chain c ON c.card_num = f.card_num
WHERE g.eval_day IN (SELECT d FROM days)
) GROUP BY ALL
