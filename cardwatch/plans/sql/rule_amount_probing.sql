WITH
-- @warehouse_ctes
SELECT f.trans_date AS event_dt, c.passport_num AS passport, c.fio, c.phone,
       'Подбор суммы' AS event_type, TIMESTAMP '2025-10-01 00:00:00' AS report_dt
FROM good_runs g JOIN fact f ON f.card_num = g.card_num AND f.trans_date = g.run_end
JOIN chain c ON c.card_num = f.card_num
WHERE g.eval_day IN (SELECT d FROM days)
