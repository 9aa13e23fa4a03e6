-- Per collection and day since 2025-08-01: priced sales, floor, nearest-rank quartiles and the highest price, in coins.
WITH sales AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections) AND price_nano IS NOT NULL AND block_time >= TIMESTAMP '2025-08-01 00:00:00')
SELECT collection_address, CAST(block_time AS DATE) AS day, count(*) AS priced_sales,
       min(price_nano) / 1e9 AS floor_coin,
       quantile_disc(price_nano, 0.25) / 1e9 AS p25_coin,
       quantile_disc(price_nano, 0.5) / 1e9 AS median_coin,
       quantile_disc(price_nano, 0.75) / 1e9 AS p75_coin,
       max(price_nano) / 1e9 AS max_coin
FROM sales GROUP BY 1, 2
