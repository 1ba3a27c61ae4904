WITH
-- @warehouse_ctes
SELECT f.trans_id, f.trans_date, f.card_num, c.account_num, c.client_id, c.passport_num,
       c.passport_valid_to, c.valid_to
FROM fact f JOIN chain c USING (card_num)
