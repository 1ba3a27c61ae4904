WITH
-- @warehouse_ctes
SELECT DISTINCT CAST(trans_date AS DATE) AS day FROM fact
WHERE CAST(trans_date AS DATE) NOT IN (SELECT CAST(event_dt AS DATE) FROM past_reports WHERE event_dt IS NOT NULL)
