-- Z-score and buyer-mix signals over the 60 days before 2026-01-01.
WITH sales AS (
    SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano
    FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)
      AND block_time >= TIMESTAMP '2025-11-02 00:00:00'
),
d AS (
    SELECT CAST(block_time AS DATE) AS trade_date, count(*) AS trades, count(DISTINCT owner_address) AS unique_buyers,
           count(DISTINCT collection_address) AS collections,
           round(CAST(count(DISTINCT owner_address)::DOUBLE / count(*) AS DECIMAL(38, 12)), 3)::DOUBLE AS buyer_ratio
    FROM sales GROUP BY 1
),
w AS (
    SELECT *, avg(trades) OVER (ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS m,
           stddev_samp(trades) OVER (ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS s
    FROM d
)
SELECT trade_date, trades, unique_buyers, collections, buyer_ratio,
       round(CAST(m AS DECIMAL(38, 12)), 1)::DOUBLE AS ma_7d, round(CAST(s AS DECIMAL(38, 12)), 1)::DOUBLE AS volatility_14d,
       CASE WHEN s > 0 THEN round(CAST((trades - m) / s AS DECIMAL(38, 12)), 2)::DOUBLE ELSE 0.0 END AS volume_z_score,
       CASE WHEN s > 0 AND (trades - m) / s > 2 THEN '📈 高活跃 — 关注跨市场机会'
            WHEN s > 0 AND (trades - m) / s < -2 THEN '📉 低活跃 — 可能地板价下跌'
            WHEN buyer_ratio > 0.85 THEN '👥 散户主导 — 无明显庄家痕迹'
            WHEN buyer_ratio < 0.40 THEN '🐋 鲸鱼主导 — 大户可能在出货'
            ELSE '➡️ 正常' END AS signal_type,
       round(CAST(m AS DECIMAL(38, 12)), 1)::DOUBLE AS baseline_trades,
       round(CAST(100.0 * ((trades - m) / m) AS DECIMAL(38, 12)), 1)::DOUBLE AS pct_vs_baseline
FROM w
