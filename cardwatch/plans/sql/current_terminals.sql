WITH
-- @warehouse_ctes
SELECT terminal_id, terminal_type, terminal_city, terminal_address, effective_from FROM history
WHERE deleted_flg = 0 AND TIMESTAMP '2025-09-30 12:00:00' BETWEEN effective_from AND effective_to
