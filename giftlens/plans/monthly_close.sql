-- Sales, buyers and volume per month and collection, today and as delivered within a day of the month's end.
WITH d AS (
    SELECT tx_hash, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano, min(ingested_at) AS seen,
           date_trunc('month', block_time)::DATE AS month
    FROM nft_events
    WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)
      AND block_time >= TIMESTAMP '2025-08-01' AND block_time < TIMESTAMP '2026-01-01'
    GROUP BY ALL)
SELECT month, collection_address, count(*) AS trades, count(DISTINCT owner_address) AS buyers, coalesce(sum(price_nano), 0) / 1e9 AS volume_coin,
       count(*) FILTER (seen < month + INTERVAL 1 MONTH + INTERVAL 1 DAY) AS trades_at_close,
       count(DISTINCT owner_address) FILTER (seen < month + INTERVAL 1 MONTH + INTERVAL 1 DAY) AS buyers_at_close,
       coalesce(sum(price_nano) FILTER (seen < month + INTERVAL 1 MONTH + INTERVAL 1 DAY), 0) / 1e9 AS volume_coin_at_close
FROM d GROUP BY 1, 2
