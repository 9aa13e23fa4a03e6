-- Weekly trades per marketplace recognised by the message's contract code hash (case-insensitive).
WITH sales AS (
    SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano
    FROM nft_events
    WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)
      AND block_time >= TIMESTAMP '2025-08-01 00:00:00'
),
hits AS (
    SELECT m.tx_hash, max(mp.label COLLATE "C") AS marketplace
    FROM messages m JOIN marketplace_addresses mp ON lower(m.code_hash) = lower(mp.code_hash) GROUP BY 1
)
SELECT CAST(date_trunc('week', s.block_time) AS DATE) AS week, coalesce(h.marketplace, 'Other') AS marketplace,
       count(*) AS trades, count(DISTINCT s.collection_address) AS collections, count(DISTINCT s.owner_address) AS buyers
FROM sales s LEFT JOIN hits h ON s.tx_hash = h.tx_hash GROUP BY 1, 2
