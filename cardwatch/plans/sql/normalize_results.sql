SELECT raw,
       CASE WHEN u IN ('APPROVED', 'ACCEPTED', 'OK') THEN 'SUCCESS'
            WHEN u IN ('DECLINED', 'DENIED', 'FAILED') THEN 'REJECT' ELSE u END AS result
FROM (SELECT raw, upper(regexp_replace(raw, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS u
      FROM (SELECT DISTINCT oper_result AS raw FROM card_transactions))
