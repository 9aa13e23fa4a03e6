-- Labels of each in-scope sale transaction, with the messages behind each label.
WITH txs AS (
    SELECT DISTINCT tx_hash FROM nft_events
    WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)
      AND block_time >= TIMESTAMP '2025-08-01 00:00:00'
),
mp AS (SELECT label, address FROM marketplace_addresses WHERE address IS NOT NULL),
msg_labels AS (
    SELECT DISTINCT m.tx_hash, m.msg_hash, coalesce(mp.label, 'Other/Unknown') AS marketplace
    FROM messages m LEFT JOIN mp ON m.source = mp.address OR m.destination = mp.address
    WHERE m.tx_hash IN (SELECT tx_hash FROM txs)
)
SELECT t.tx_hash, coalesce(l.marketplace, 'Other/Unknown') AS marketplace,
       count(DISTINCT l.msg_hash) AS matched_messages
FROM txs t LEFT JOIN msg_labels l ON t.tx_hash = l.tx_hash
GROUP BY 1, 2
