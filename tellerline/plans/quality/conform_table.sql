SELECT client_id, nullif(COLUMNS(* EXCLUDE client_id), ''), NULL::VARCHAR AS unreadable_column
FROM bank_clients
