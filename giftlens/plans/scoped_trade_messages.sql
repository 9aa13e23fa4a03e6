-- Messages of in-scope sale transactions created no earlier than a day before 2025-08-01.
SELECT DISTINCT msg_hash, tx_hash, source, destination, created_at, code_hash
FROM messages
WHERE tx_hash IN (
        SELECT tx_hash FROM nft_events WHERE type = 'sale'
          AND collection_address IN (SELECT col_address FROM gift_collections)
          AND block_time >= TIMESTAMP '2025-08-01 00:00:00')
  AND (created_at IS NULL OR created_at >= TIMESTAMP '2025-07-31 00:00:00')
