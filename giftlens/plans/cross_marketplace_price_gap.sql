-- Collection-days where the lowest prices of two marketplaces differ by more than 10%.
WITH sales AS (
    SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano
    FROM nft_events
    WHERE type = 'sale' AND price_nano IS NOT NULL AND collection_address IN (SELECT col_address FROM gift_collections)
      AND block_time >= TIMESTAMP '2025-08-01 00:00:00'
),
mp AS (SELECT label, address FROM marketplace_addresses WHERE address IS NOT NULL),
hits AS (
    SELECT m.tx_hash, max(mp.label COLLATE "C") AS marketplace
    FROM messages m JOIN mp ON m.source = mp.address OR m.destination = mp.address GROUP BY 1
),
p AS (
    SELECT s.collection_address, CAST(s.block_time AS DATE) AS day, h.marketplace, min(s.price_nano / 1e9) AS price
    FROM sales s JOIN hits h ON s.tx_hash = h.tx_hash GROUP BY 1, 2, 3
)
SELECT a.collection_address, a.day, a.marketplace AS market_a, b.marketplace AS market_b,
       a.price AS price_a, b.price AS price_b, abs(a.price - b.price) / least(a.price, b.price) AS gap
FROM p a JOIN p b ON a.collection_address = b.collection_address AND a.day = b.day
     AND a.marketplace COLLATE "C" < b.marketplace COLLATE "C"
WHERE abs(a.price - b.price) / least(a.price, b.price) > 0.10
