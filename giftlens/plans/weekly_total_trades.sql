-- Distinct trades, collections and buyers per week.
WITH trades AS (
    SELECT DISTINCT tx_hash, block_time, collection_address, owner_address AS buyer, prev_owner AS seller
    FROM nft_events
    WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)
      AND block_time >= TIMESTAMP '2025-08-01 00:00:00'
)
SELECT CAST(date_trunc('week', block_time) AS DATE) AS week, count(*) AS trades,
       count(DISTINCT collection_address) AS collections, count(DISTINCT buyer) AS buyers,
       100.0::DOUBLE AS pct_share, CAST(NULL AS BIGINT) AS wow_change
FROM trades GROUP BY 1
