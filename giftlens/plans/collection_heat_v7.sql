-- Older heat ranking: active days, distinct buyers, unscaled liquidity, top 100 by 7-day sales.
WITH sales AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections) AND block_time >= TIMESTAMP '2025-10-03 00:00:00'),
daily AS (SELECT collection_address, CAST(block_time AS DATE) AS day, count(*) AS d FROM sales GROUP BY 1, 2),
per AS (
    SELECT collection_address, count(*) AS total_trades_90d, max(d) AS peak_daily_trades, avg(d) AS mean_d,
           CAST(coalesce(sum(d) FILTER (WHERE day >= DATE '2025-12-25'), 0) AS BIGINT) AS trades_7d
    FROM daily GROUP BY 1
),
buyers AS (SELECT collection_address, count(DISTINCT owner_address) AS unique_buyers_90d FROM sales GROUP BY 1)
SELECT p.collection_address, total_trades_90d, unique_buyers_90d, peak_daily_trades, round(CAST(mean_d AS DECIMAL(38, 12)), 1)::DOUBLE AS avg_daily_trades, trades_7d,
       CASE WHEN trades_7d >= 500 THEN '🔥 极热' WHEN trades_7d >= 100 THEN '🔶 热门' WHEN trades_7d >= 20 THEN '🟡 温和'
            WHEN trades_7d > 0 THEN '🟢 有交易' ELSE '⚪ 沉寂' END AS heat_level,
       unique_buyers_90d * mean_d AS liquidity_score
FROM per p JOIN buyers b ON p.collection_address = b.collection_address
ORDER BY trades_7d DESC, p.collection_address COLLATE "C" LIMIT 100
