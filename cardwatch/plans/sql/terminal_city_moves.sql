WITH
-- @warehouse_ctes
SELECT terminal_id, from_city, terminal_city AS to_city, effective_from AS moved_at FROM (
    SELECT *, lag(terminal_city) OVER w AS from_city, row_number() OVER w AS k
    FROM history WINDOW w AS (PARTITION BY terminal_id ORDER BY effective_from))
WHERE k > 1 AND from_city IS DISTINCT FROM terminal_city
