-- Lowest and lower-median priced sale per collection over the 7 days before 2026-01-01.
WITH sales AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections) AND price_nano IS NOT NULL AND block_time >= TIMESTAMP '2025-12-25 00:00:00')
SELECT collection_address, min(price_nano) / 1e9 AS floor_coin, count(*) AS priced_sales,
       quantile_disc(price_nano, 0.5) / 1e9 AS median_coin
FROM sales GROUP BY 1
