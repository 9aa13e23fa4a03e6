-- Per collection over 90 days: active days, sales, distinct buyers and the liquidity score from them.
WITH sales AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections) AND block_time >= TIMESTAMP '2025-10-03 00:00:00'),
per AS (
    SELECT collection_address, count(DISTINCT CAST(block_time AS DATE)) AS active_days, count(*) AS trades_90d,
           count(DISTINCT owner_address) AS distinct_buyers_90d,
           count(*) FILTER (WHERE block_time >= TIMESTAMP '2025-12-25 00:00:00') AS trades_7d
    FROM sales GROUP BY 1
)
SELECT collection_address, active_days, trades_90d, distinct_buyers_90d,
       round(CAST(trades_90d::DOUBLE / active_days AS DECIMAL(38, 12)), 1)::DOUBLE AS avg_daily_trades, trades_7d,
       round(CAST(distinct_buyers_90d * round(CAST(trades_90d::DOUBLE / active_days AS DECIMAL(38, 12)), 1)::DOUBLE / 100 AS DECIMAL(38, 12)), 1)::DOUBLE AS liquidity_score_true
FROM per
