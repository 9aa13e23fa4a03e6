-- Whale purchases of the last 60 days by UTC weekday and UTC+8 hour.
WITH sales AS (
    SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano
    FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)
),
whales AS (
    SELECT owner_address FROM sales WHERE block_time >= TIMESTAMP '2025-10-03 00:00:00' AND owner_address IS NOT NULL
    GROUP BY 1 HAVING count(*) >= 100
),
wt AS (SELECT * FROM sales WHERE block_time >= TIMESTAMP '2025-11-02 00:00:00' AND owner_address IN (SELECT owner_address FROM whales)),
cells AS (
    SELECT CAST(dayofweek(block_time) AS INTEGER) AS day_of_week_num, CAST((hour(block_time) + 8) % 24 AS INTEGER) AS beijing_hour,
           count(*) AS whale_trades
    FROM wt GROUP BY 1, 2
)
SELECT day_of_week_num, ['周日','周一','周二','周三','周四','周五','周六'][day_of_week_num + 1] AS day_name_cn, beijing_hour, whale_trades,
       round(CAST(100.0 * (whale_trades::DOUBLE / sum(whale_trades) OVER (PARTITION BY day_of_week_num)) AS DECIMAL(38, 12)), 2)::DOUBLE AS pct_of_day,
       CASE WHEN whale_trades >= 1.5 * avg(whale_trades) OVER (PARTITION BY day_of_week_num) THEN '🔴 鲸鱼高峰'
            WHEN whale_trades <= 0.5 * avg(whale_trades) OVER (PARTITION BY day_of_week_num) THEN '🟢 低流动性窗口'
            ELSE '🟡 正常' END AS activity_level
FROM cells
