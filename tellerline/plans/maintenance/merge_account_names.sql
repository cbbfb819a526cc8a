SELECT a.* REPLACE (
    if(c.client_id IS NULL, account_name, concat(first_name, ' ', last_name, ' сметка ', currency))
        AS account_name
)
FROM accounts AS a LEFT JOIN bank_clients AS c USING (client_id)
