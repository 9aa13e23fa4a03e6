-- Weekly sales per collection and marketplace with the share of the collection's week.
WITH sales AS (
    SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano
    FROM nft_events
    WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)
      AND block_time >= TIMESTAMP '2025-08-01 00:00:00'
),
mp AS (SELECT label, address FROM marketplace_addresses WHERE address IS NOT NULL),
hits AS (
    SELECT m.tx_hash, max(mp.label COLLATE "C") AS marketplace
    FROM messages m JOIN mp ON m.source = mp.address OR m.destination = mp.address GROUP BY 1
),
weekly AS (
    SELECT CAST(date_trunc('week', s.block_time) AS DATE) AS week, s.collection_address,
           coalesce(h.marketplace, 'Other') AS marketplace, count(*) AS trades, count(DISTINCT s.owner_address) AS buyers
    FROM sales s LEFT JOIN hits h ON s.tx_hash = h.tx_hash GROUP BY 1, 2, 3
)
SELECT week, collection_address, marketplace, trades, buyers,
       round(CAST(100.0 * (trades::DOUBLE / sum(trades) OVER (PARTITION BY week, collection_address)) AS DECIMAL(38, 12)), 2)::DOUBLE AS pct_of_collection_week
FROM weekly
