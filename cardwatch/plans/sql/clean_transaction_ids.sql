SELECT raw, nullif(regexp_replace(raw, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS id
FROM (SELECT DISTINCT trans_id AS raw FROM card_transactions)
