-- Daily floor price per collection with change against the collection's previous floor day.
WITH sales AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections) AND price_nano IS NOT NULL AND block_time >= TIMESTAMP '2025-08-01 00:00:00'),
daily AS (
    SELECT collection_address, CAST(block_time AS DATE) AS day, min(price_nano) / 1e9 AS floor_coin, count(*) AS priced_sales
    FROM sales GROUP BY 1, 2
)
SELECT *, round(CAST(100.0 * (floor_coin / lag(floor_coin) OVER (PARTITION BY collection_address ORDER BY day) - 1) AS DECIMAL(38, 12)), 2)::DOUBLE AS floor_change_pct
FROM daily
