WITH
-- @warehouse_ctes
SELECT f.trans_id, f.card_num,
       CASE WHEN c.card_num IS NULL THEN 'no_card' WHEN a.account_num IS NULL THEN 'no_account' ELSE 'no_client' END AS reason
FROM fact f LEFT JOIN dim_cards c ON c.card_num = f.card_num
LEFT JOIN dim_accounts a ON a.account_num = c.account_num
LEFT JOIN dim_clients l ON l.client_id = a.client
WHERE l.client_id IS NULL
