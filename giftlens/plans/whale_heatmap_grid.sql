-- All 168 weekday x hour cells of whale purchases, empty cells as zero.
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
    SELECT CAST(dayofweek(block_time) AS INTEGER) AS d, CAST((hour(block_time) + 8) % 24 AS INTEGER) AS h, count(*) AS n
    FROM wt GROUP BY 1, 2
),
grid AS (
    SELECT CAST(d.d AS INTEGER) AS day_of_week_num, CAST(h.h AS INTEGER) AS beijing_hour, coalesce(c.n, 0) AS whale_trades
    FROM range(7) d(d) CROSS JOIN range(24) h(h) LEFT JOIN cells c ON c.d = d.d AND c.h = h.h
),
w AS (
    SELECT *, sum(whale_trades) OVER (PARTITION BY day_of_week_num) AS tot,
           avg(whale_trades) OVER (PARTITION BY day_of_week_num) AS mean FROM grid
)
SELECT day_of_week_num, beijing_hour, whale_trades,
       CASE WHEN tot > 0 THEN round(CAST(100.0 * (whale_trades::DOUBLE / tot) AS DECIMAL(38, 12)), 2)::DOUBLE END AS pct_of_day,
       CASE WHEN tot = 0 THEN NULL WHEN whale_trades >= 1.5 * mean THEN '🔴 鲸鱼高峰'
            WHEN whale_trades <= 0.5 * mean THEN '🟢 低流动性窗口' ELSE '🟡 正常' END AS activity_level
FROM w
