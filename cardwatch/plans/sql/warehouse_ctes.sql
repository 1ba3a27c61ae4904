-- Shared steps: file catalog, header check, conformed rows, fact, blacklist,
-- type-1 dimensions, terminal history, client chain and report days.
classified AS (
    SELECT file_name, header, received_at, feed,
           CASE WHEN feed IS NOT NULL
                THEN try_strptime(regexp_extract(file_name, '_([0-9]{8})\.[a-z]+$', 1), '%d%m%Y')::DATE END AS file_dt
    FROM (
        SELECT *, CASE
            WHEN regexp_full_match(file_name, 'transactions_[0-9]{8}\.txt') THEN 'transactions'
            WHEN regexp_full_match(file_name, 'terminals_[0-9]{8}\.xlsx') THEN 'terminals'
            WHEN regexp_full_match(file_name, 'passport_blacklist_[0-9]{8}\.xlsx') THEN 'passport_blacklist'
        END AS feed
        FROM feed_files)
),
header_delims AS (
    SELECT *,
        CASE WHEN feed <> 'transactions' THEN chr(9)
             ELSE (SELECT d FROM (VALUES (1, ';'), (2, ','), (3, chr(9)), (4, '|')) v(o, d)
                   WHERE length(header) - length(replace(header, d, '')) > 0
                   ORDER BY length(header) - length(replace(header, d, '')) DESC, o LIMIT 1)
        END AS delim0
    FROM classified WHERE feed IS NOT NULL
),
header_names AS (
    SELECT file_name, feed, coalesce(delim0, ';') AS delimiter,
           list_transform(string_split(header, coalesce(delim0, ';')),
                          lambda x: lower(regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS names
    FROM header_delims
),
header_aliased AS (
    SELECT file_name, feed, delimiter,
        CASE feed
          WHEN 'transactions' THEN list_transform(names, lambda n: CASE
              WHEN n = 'transaction_id' AND NOT list_contains(names, 'trans_id') THEN 'trans_id'
              WHEN n = 'transaction_date' AND NOT list_contains(names, 'trans_date') THEN 'trans_date'
              WHEN n = 'amount' AND NOT list_contains(names, 'amt') THEN 'amt'
              WHEN n = 'terminal_id' AND NOT list_contains(names, 'terminal') THEN 'terminal'
              ELSE n END)
          WHEN 'terminals' THEN list_transform(names, lambda n: CASE
              WHEN n = 'id' AND NOT list_contains(names, 'terminal_id') THEN 'terminal_id'
              WHEN n = 'type' AND NOT list_contains(names, 'terminal_type') THEN 'terminal_type'
              WHEN n = 'city' AND NOT list_contains(names, 'terminal_city') THEN 'terminal_city'
              WHEN n = 'address' AND NOT list_contains(names, 'terminal_address') THEN 'terminal_address'
              ELSE n END)
          ELSE list_transform(names, lambda n: CASE
              WHEN n = 'passport' AND NOT list_contains(names, 'passport_num') THEN 'passport_num'
              WHEN n = 'date' AND NOT list_contains(names, 'entry_dt') THEN 'entry_dt'
              ELSE n END)
        END AS aliased,
        CASE feed
          WHEN 'transactions' THEN ['trans_id', 'trans_date', 'card_num', 'oper_type', 'amt', 'oper_result', 'terminal']
          WHEN 'terminals' THEN ['terminal_id', 'terminal_type', 'terminal_city', 'terminal_address']
          ELSE ['passport_num', 'entry_dt']
        END AS required
    FROM header_names
),
headers AS (
    SELECT file_name, feed, delimiter,
           list_sort(list_filter(required, lambda r: NOT list_contains(aliased, r))) AS missing,
           list_sort(list_filter(aliased, lambda n: NOT list_contains(required, n))) AS extra,
           len(list_filter(required, lambda r: NOT list_contains(aliased, r))) = 0 AS complete
    FROM header_aliased
),
good_files AS (
    SELECT c.file_name, c.feed, c.file_dt, c.received_at
    FROM classified c JOIN headers h USING (file_name)
    WHERE c.file_dt IS NOT NULL AND h.complete
),
raw_tx AS (SELECT DISTINCT * FROM card_transactions),
conformed AS (
    SELECT r.file_name, g.file_dt, r.line_no,
        nullif(regexp_replace(r.trans_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS trans_id,
        CASE
          WHEN regexp_full_match(r.trans_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([0-9]{2}):[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
               AND substr(r.trans_date, 12, 2)::INT < 24 THEN try_cast(r.trans_date AS TIMESTAMP)
          WHEN regexp_full_match(r.trans_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
               AND substr(r.trans_date, 12, 2)::INT < 24 THEN try_cast(replace(r.trans_date, 'T', ' ') AS TIMESTAMP)
          WHEN regexp_full_match(r.trans_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               THEN try_strptime(r.trans_date, '%d.%m.%Y %H:%M:%S')
        END AS trans_date,
        r.card_num, r.oper_type,
        CASE WHEN regexp_full_match(replace(r.amt, ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN try_cast(replace(r.amt, ',', '.') AS DECIMAL(18, 2)) END AS amt,
        regexp_full_match(replace(r.amt, ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS amt_is_number,
        CASE WHEN upper(regexp_replace(r.oper_result, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('APPROVED', 'ACCEPTED', 'OK') THEN 'SUCCESS'
             WHEN upper(regexp_replace(r.oper_result, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('DECLINED', 'DENIED', 'FAILED') THEN 'REJECT'
             ELSE upper(regexp_replace(r.oper_result, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) END AS oper_result,
        r.terminal, r.trans_id AS raw_trans_id, r.trans_date AS raw_trans_date
    FROM raw_tx r JOIN good_files g ON g.file_name = r.file_name AND g.feed = 'transactions'
),
checked AS (
    SELECT *, CASE WHEN trans_id IS NULL THEN 'missing_trans_id'
                   WHEN trans_date IS NULL THEN 'bad_trans_date'
                   WHEN amt_is_number AND amt IS NULL THEN 'amount_overflow' END AS reason
    FROM conformed
),
fact AS (
    SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal
    FROM (SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY file_dt, file_name, line_no) AS k
          FROM checked WHERE reason IS NULL)
    WHERE k = 1
),
blacklist AS (
    SELECT DISTINCT b.passport_num, CAST(b.entry_dt AS DATE) AS entry_dt
    FROM (SELECT DISTINCT * FROM blacklist_entries) b
    JOIN good_files g ON g.file_name = b.file_name AND g.feed = 'passport_blacklist'
    WHERE b.passport_num IS NOT NULL AND b.entry_dt IS NOT NULL
),
card_rows AS (SELECT DISTINCT card_num AS k, account AS account_num, extract_dt FROM cards WHERE account IS NOT NULL),
card_ok AS (SELECT * FROM card_rows WHERE extract_dt NOT IN
            (SELECT extract_dt FROM card_rows GROUP BY extract_dt, k HAVING count(*) > 1)),
card_marks AS (
    SELECT *, lag(account_num) OVER w IS DISTINCT FROM account_num AND lag(extract_dt) OVER w IS NOT NULL AS chg
    FROM card_ok WINDOW w AS (PARTITION BY k ORDER BY extract_dt)
),
dim_cards AS (
    SELECT k AS card_num, arg_max_null(account_num, extract_dt) AS account_num,
           CAST(min(extract_dt) AS TIMESTAMP) AS create_dt,
           CAST(max(CASE WHEN chg THEN extract_dt END) AS TIMESTAMP) AS update_dt
    FROM card_marks GROUP BY k
),
acc_rows AS (SELECT DISTINCT account AS k, valid_to, client, extract_dt FROM accounts),
acc_ok AS (SELECT * FROM acc_rows WHERE extract_dt NOT IN
           (SELECT extract_dt FROM acc_rows GROUP BY extract_dt, k HAVING count(*) > 1)),
acc_marks AS (
    SELECT *, (lag(valid_to) OVER w IS DISTINCT FROM valid_to OR lag(client) OVER w IS DISTINCT FROM client)
              AND lag(extract_dt) OVER w IS NOT NULL AS chg
    FROM acc_ok WINDOW w AS (PARTITION BY k ORDER BY extract_dt)
),
dim_accounts AS (
    SELECT k AS account_num, arg_max_null(valid_to, extract_dt) AS valid_to, arg_max_null(client, extract_dt) AS client,
           CAST(min(extract_dt) AS TIMESTAMP) AS create_dt,
           CAST(max(CASE WHEN chg THEN extract_dt END) AS TIMESTAMP) AS update_dt
    FROM acc_marks GROUP BY k
),
cli_rows AS (SELECT DISTINCT client_id AS k, last_name, first_name, patronymic, date_of_birth, passport_num,
                    passport_valid_to, phone, extract_dt FROM cardholders),
cli_ok AS (SELECT * FROM cli_rows WHERE extract_dt NOT IN
           (SELECT extract_dt FROM cli_rows GROUP BY extract_dt, k HAVING count(*) > 1)),
cli_marks AS (
    SELECT *, (lag(last_name) OVER w IS DISTINCT FROM last_name OR lag(first_name) OVER w IS DISTINCT FROM first_name
               OR lag(patronymic) OVER w IS DISTINCT FROM patronymic OR lag(date_of_birth) OVER w IS DISTINCT FROM date_of_birth
               OR lag(passport_num) OVER w IS DISTINCT FROM passport_num
               OR lag(passport_valid_to) OVER w IS DISTINCT FROM passport_valid_to
               OR lag(phone) OVER w IS DISTINCT FROM phone) AND lag(extract_dt) OVER w IS NOT NULL AS chg
    FROM cli_ok WINDOW w AS (PARTITION BY k ORDER BY extract_dt)
),
dim_clients AS (
    SELECT k AS client_id, arg_max_null(last_name, extract_dt) AS last_name, arg_max_null(first_name, extract_dt) AS first_name,
           arg_max_null(patronymic, extract_dt) AS patronymic, arg_max_null(date_of_birth, extract_dt) AS date_of_birth,
           arg_max_null(passport_num, extract_dt) AS passport_num, arg_max_null(passport_valid_to, extract_dt) AS passport_valid_to,
           arg_max_null(phone, extract_dt) AS phone,
           CAST(min(extract_dt) AS TIMESTAMP) AS create_dt,
           CAST(max(CASE WHEN chg THEN extract_dt END) AS TIMESTAMP) AS update_dt
    FROM cli_marks GROUP BY k
),
snap_files AS (
    SELECT g.file_name, g.file_dt FROM good_files g
    WHERE g.feed = 'terminals' AND NOT EXISTS (
        SELECT 1 FROM (SELECT DISTINCT * FROM terminal_snapshots) s WHERE s.file_name = g.file_name
        GROUP BY s.file_name HAVING count(*) FILTER (WHERE s.terminal_id IS NULL) > 0
                                 OR count(s.terminal_id) <> count(DISTINCT s.terminal_id))
),
snaps AS (SELECT *, row_number() OVER (ORDER BY file_dt) AS i FROM snap_files),
present AS (
    SELECT s.terminal_id, s.terminal_type, s.terminal_city, s.terminal_address, p.i, p.file_dt
    FROM (SELECT DISTINCT * FROM terminal_snapshots) s JOIN snaps p USING (file_name)
),
present_marks AS (
    SELECT *,
        CASE WHEN lag(i) OVER w = i - 1
                  AND lag(terminal_type) OVER w IS NOT DISTINCT FROM terminal_type
                  AND lag(terminal_city) OVER w IS NOT DISTINCT FROM terminal_city
                  AND lag(terminal_address) OVER w IS NOT DISTINCT FROM terminal_address
             THEN 0 ELSE 1 END AS new_version,
        lead(i) OVER w AS next_i
    FROM present WINDOW w AS (PARTITION BY terminal_id ORDER BY i)
),
present_versions AS (
    SELECT *, sum(new_version) OVER (PARTITION BY terminal_id ORDER BY i) AS v FROM present_marks
),
history_runs AS (
    SELECT terminal_id, any_value(terminal_type) AS terminal_type, any_value(terminal_city) AS terminal_city,
           any_value(terminal_address) AS terminal_address, min(file_dt) AS first_dt, max(i) AS last_i,
           arg_max_null(next_i, i) AS after_i
    FROM present_versions GROUP BY terminal_id, v
),
history AS (
    SELECT r.terminal_id, r.terminal_type, r.terminal_city, r.terminal_address,
           CAST(r.first_dt AS TIMESTAMP) AS effective_from,
           CASE WHEN nx.file_dt IS NULL THEN TIMESTAMP '5999-12-31 23:59:59'
                ELSE CAST(nx.file_dt AS TIMESTAMP) - INTERVAL 1 SECOND END AS effective_to,
           CASE WHEN nx.file_dt IS NOT NULL AND (r.after_i IS NULL OR r.after_i <> r.last_i + 1) THEN 1 ELSE 0 END AS deleted_flg
    FROM history_runs r LEFT JOIN snaps nx ON nx.i = r.last_i + 1
),
chain AS (
    SELECT c.card_num, a.account_num, a.valid_to, l.client_id, l.passport_num, l.passport_valid_to, l.phone,
           l.last_name || ' ' || l.first_name || ' ' || coalesce(l.patronymic, '') AS fio
    FROM dim_cards c JOIN dim_accounts a ON a.account_num = c.account_num JOIN dim_clients l ON l.client_id = a.client
),
days AS (SELECT DISTINCT file_dt AS d FROM good_files WHERE feed = 'transactions'),
day_tx AS (SELECT f.*, CAST(f.trans_date AS DATE) AS d FROM fact f WHERE CAST(f.trans_date AS DATE) IN (SELECT d FROM days)),
with_city AS (
    SELECT t.*, h.terminal_city AS city
    FROM fact t LEFT JOIN history h
      ON h.terminal_id = t.terminal AND h.deleted_flg = 0 AND t.trans_date BETWEEN h.effective_from AND h.effective_to
),
pairs AS (
    SELECT a.card_num, a.trans_id AS trans_id1, a.trans_date AS trans_date1, a.city AS city1,
           b.trans_id AS trans_id2, b.trans_date AS trans_date2, b.city AS city2
    FROM with_city a JOIN with_city b
      ON a.card_num = b.card_num AND CAST(a.trans_date AS DATE) = CAST(b.trans_date AS DATE)
     AND a.trans_date < b.trans_date AND b.trans_date <= a.trans_date + INTERVAL 1 HOUR
     AND coalesce(a.city, '?') <> coalesce(b.city, '?')
),
eval_rows AS (
    SELECT e.d AS eval_day, f.*
    FROM (SELECT DISTINCT CAST(trans_date AS DATE) AS d FROM fact) e
    JOIN fact f ON f.trans_date >= CAST(e.d AS TIMESTAMP) - INTERVAL 20 MINUTE
               AND f.trans_date < CAST(e.d AS TIMESTAMP) + INTERVAL 1 DAY
),
eval_steps AS (
    SELECT *, CASE WHEN lag(oper_result) OVER w = 'REJECT' AND amt IS NOT NULL AND lag(amt) OVER w IS NOT NULL
                        AND amt < lag(amt) OVER w THEN 0 ELSE 1 END AS brk
    FROM eval_rows WINDOW w AS (PARTITION BY card_num, eval_day ORDER BY trans_date, trans_id)
),
eval_runs AS (
    SELECT *, sum(brk) OVER (PARTITION BY card_num, eval_day ORDER BY trans_date, trans_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM eval_steps
),
runs AS (
    SELECT card_num, eval_day, min(trans_date) AS run_start, max(trans_date) AS run_end, count(*) AS run_rows,
           arg_max_null(trans_id, (trans_date, trans_id)) AS last_trans_id,
           arg_max_null(oper_result, (trans_date, trans_id)) AS last_result,
           count(*) FILTER (WHERE oper_result = 'REJECT') AS rejects
    FROM eval_runs GROUP BY card_num, eval_day, run
),
good_runs AS (
    SELECT card_num, eval_day, run_start, run_end, run_rows, last_trans_id FROM runs
    WHERE run_rows >= 4 AND rejects = run_rows - 1 AND last_result = 'SUCCESS'
      AND run_end - run_start <= INTERVAL 20 MINUTE AND CAST(run_end AS DATE) = eval_day
)
