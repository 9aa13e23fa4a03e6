-- Weekly trades per marketplace recognised by an 11-character address prefix on either side.
WITH sales AS (
    SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano
    FROM nft_events
    WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)
      AND block_time >= TIMESTAMP '2025-08-01 00:00:00'
),
px AS (SELECT DISTINCT label, substr(address, 1, 11) AS prefix FROM marketplace_addresses WHERE address IS NOT NULL),
hits AS (
    SELECT m.tx_hash, max(px.label COLLATE "C") AS marketplace
    FROM messages m JOIN px ON starts_with(m.source, px.prefix) OR starts_with(m.destination, px.prefix) GROUP BY 1
)
SELECT CAST(date_trunc('week', s.block_time) AS DATE) AS week, coalesce(h.marketplace, 'Other') AS marketplace,
       count(*) AS trades, count(DISTINCT s.owner_address) AS buyers
FROM sales s LEFT JOIN hits h ON s.tx_hash = h.tx_hash GROUP BY 1, 2
