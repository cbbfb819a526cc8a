SELECT client_id, first_name, last_name
FROM bank_clients
WHERE client_id IN (SELECT client_id FROM accounts WHERE currency NOT IN ('BGN', ''))
