-- One row per message id, with the message day.
SELECT DISTINCT msg_hash, tx_hash, source, destination, created_at, CAST(created_at AS DATE) AS created_day, code_hash
FROM messages WHERE msg_hash IS NOT NULL AND tx_hash IS NOT NULL
