-- Days of the 30 before 2026-01-01 above 1.5x or below 0.5x their 7-row mean.
WITH sales AS (
    SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano
    FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)
      AND block_time >= TIMESTAMP '2025-12-02 00:00:00'
),
d AS (
    SELECT CAST(block_time AS DATE) AS trade_date, count(*) AS trades, count(DISTINCT owner_address) AS unique_buyers,
           count(DISTINCT collection_address) AS collections,
           round(CAST(count(DISTINCT owner_address)::DOUBLE / count(*) AS DECIMAL(38, 12)), 3)::DOUBLE AS buyer_ratio
    FROM sales GROUP BY 1
),
w AS (SELECT *, avg(trades) OVER (ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trades_7d_ma FROM d)
SELECT trade_date, trades, unique_buyers, collections, buyer_ratio, trades_7d_ma,
       CASE WHEN trades > 1.5 * trades_7d_ma THEN '📈 异常活跃 — 注意套利窗口'
            WHEN trades < 0.5 * trades_7d_ma THEN '📉 异常冷清 — 可能地板价下跌' ELSE '正常' END AS anomaly_alert
FROM w
