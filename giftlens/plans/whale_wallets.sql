-- Buyers with at least 100 in-scope purchases in the 90 days before 2026-01-01.
WITH sales AS (
    SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano
    FROM nft_events
    WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)
      AND block_time >= TIMESTAMP '2025-10-03 00:00:00'
)
SELECT owner_address AS wallet, count(*) AS buys_90d,
       count(*) FILTER (WHERE block_time >= TIMESTAMP '2025-11-02 00:00:00') AS buys_60d
FROM sales WHERE owner_address IS NOT NULL GROUP BY 1 HAVING count(*) >= 100
