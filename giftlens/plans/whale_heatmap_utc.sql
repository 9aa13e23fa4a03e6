-- Whale purchases by UTC weekday and hour with the UTC+8 hour beside them.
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
    SELECT CAST(dayofweek(block_time) AS INTEGER) AS trade_dow, CAST(hour(block_time) AS INTEGER) AS trade_hour, count(*) AS whale_trades
    FROM wt GROUP BY 1, 2
)
SELECT trade_dow, ['周日','周一','周二','周三','周四','周五','周六'][trade_dow + 1] AS day_name_cn, trade_hour, CAST((trade_hour + 8) % 24 AS INTEGER) AS beijing_hour,
       whale_trades, 100.0 * (whale_trades::DOUBLE / sum(whale_trades) OVER (PARTITION BY trade_dow)) AS pct_of_day
FROM cells
