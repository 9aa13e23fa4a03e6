-- One label per in-scope sale transaction: the greatest matched label, else Other.
WITH txs AS (
    SELECT DISTINCT tx_hash FROM nft_events
    WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)
      AND block_time >= TIMESTAMP '2025-08-01 00:00:00'
),
mp AS (SELECT label, address FROM marketplace_addresses WHERE address IS NOT NULL),
hits AS (
    SELECT m.tx_hash, max(mp.label COLLATE "C") AS marketplace, count(DISTINCT mp.label) AS label_count
    FROM messages m JOIN mp ON m.source = mp.address OR m.destination = mp.address
    GROUP BY 1
)
SELECT t.tx_hash, coalesce(h.marketplace, 'Other') AS marketplace, coalesce(h.label_count, 0) AS label_count
FROM txs t LEFT JOIN hits h ON t.tx_hash = h.tx_hash
