WITH
-- @warehouse_ctes
SELECT client_id, last_name || ' ' || first_name || ' ' || coalesce(patronymic, '') AS fio FROM dim_clients
