SELECT raw,
       CASE WHEN regexp_full_match(replace(raw, ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(replace(raw, ',', '.') AS DECIMAL(18, 2)) END AS amount
FROM (SELECT DISTINCT amt AS raw FROM card_transactions)
