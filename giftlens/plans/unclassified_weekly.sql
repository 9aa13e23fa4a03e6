-- Every distinct trade labelled 'Not Yet Classified', per week.
WITH trades AS (
    SELECT DISTINCT tx_hash, block_time, collection_address, owner_address AS buyer, prev_owner AS seller
    FROM nft_events
    WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)
      AND block_time >= TIMESTAMP '2025-08-01 00:00:00'
)
SELECT CAST(date_trunc('week', block_time) AS DATE) AS week, 'Not Yet Classified' AS marketplace, count(*) AS trade_count,
       count(DISTINCT collection_address) AS active_collections, count(DISTINCT buyer) AS unique_buyers,
       100.0::DOUBLE AS pct_market_share
FROM trades GROUP BY 1
