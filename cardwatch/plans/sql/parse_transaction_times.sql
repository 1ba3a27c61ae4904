SELECT raw, ts, ts IS NOT NULL AS ok
FROM (
    SELECT raw, CASE
        WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             AND substr(raw, 12, 2)::INT < 24 THEN try_cast(raw AS TIMESTAMP)
        WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND substr(raw, 12, 2)::INT < 24 THEN try_cast(replace(raw, 'T', ' ') AS TIMESTAMP)
        WHEN regexp_full_match(raw, '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(raw, '%d.%m.%Y %H:%M:%S')
    END AS ts
    FROM (SELECT DISTINCT trans_date AS raw FROM card_transactions))
