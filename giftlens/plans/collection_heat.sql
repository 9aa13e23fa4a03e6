-- Top 100 collections by 7-day sales: 90-day daily statistics, heat level, liquidity and trend.
WITH sales AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections) AND block_time >= TIMESTAMP '2025-10-03 00:00:00'),
daily AS (
    SELECT collection_address, CAST(block_time AS DATE) AS day, count(*) AS d, count(DISTINCT owner_address) AS b
    FROM sales GROUP BY 1, 2
),
per AS (
    SELECT collection_address, count(*) AS total_trades_90d, count(DISTINCT b) AS unique_buyers_90d,
           max(d) AS peak_daily_trades, round(CAST(avg(d) AS DECIMAL(38, 12)), 1)::DOUBLE AS avg_daily_trades,
           CAST(coalesce(sum(d) FILTER (WHERE day >= DATE '2025-12-25'), 0) AS BIGINT) AS trades_7d,
           CAST(coalesce(sum(d) FILTER (WHERE day >= DATE '2025-12-02'), 0) AS BIGINT) AS trades_30d
    FROM daily GROUP BY 1
)
SELECT collection_address, total_trades_90d, unique_buyers_90d, peak_daily_trades, avg_daily_trades, trades_7d, trades_30d,
       CASE WHEN trades_7d >= 500 THEN '🔥 极热' WHEN trades_7d >= 100 THEN '🔶 热门' WHEN trades_7d >= 20 THEN '🟡 温和'
            WHEN trades_7d > 0 THEN '🟢 有交易' ELSE '⚪ 沉寂' END AS heat_level,
       round(CAST(unique_buyers_90d * avg_daily_trades / 100 AS DECIMAL(38, 12)), 1)::DOUBLE AS liquidity_score,
       CASE WHEN trades_30d > 0 AND 4.3 * trades_7d > trades_30d THEN '📈 加速中'
            WHEN trades_30d > 0 AND 4.3 * trades_7d < 0.5 * trades_30d THEN '📉 降温中'
            WHEN trades_7d > 0 THEN '➡️ 稳定' ELSE '—' END AS trend
FROM per ORDER BY trades_7d DESC, collection_address COLLATE "C" LIMIT 100
