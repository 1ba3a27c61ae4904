WITH
-- @warehouse_ctes
SELECT c.file_name, c.file_dt,
       CASE WHEN NOT h.complete THEN 'rejected_header'
            WHEN coalesce(s.nulls, 0) > 0 OR coalesce(s.ids, 0) <> coalesce(s.distinct_ids, 0) THEN 'rejected_key'
            ELSE 'accepted' END AS status,
       coalesce(s.n, 0) AS rows, coalesce(s.distinct_ids, 0) AS terminals
FROM classified c JOIN headers h USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS n, count(terminal_id) AS ids, count(DISTINCT terminal_id) AS distinct_ids,
                  count(*) FILTER (WHERE terminal_id IS NULL) AS nulls
           FROM (SELECT DISTINCT * FROM terminal_snapshots) GROUP BY file_name) s USING (file_name)
WHERE c.feed = 'terminals' AND c.file_dt IS NOT NULL
