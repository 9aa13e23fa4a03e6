-- Per token with a mint or sale: mint time, first sale, sales and days between.
WITH ev AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE collection_address IN (SELECT col_address FROM gift_collections) AND type IN ('mint', 'sale'))
SELECT collection_address, nft_id, min(block_time) FILTER (WHERE type = 'mint') AS mint_time,
       min(block_time) FILTER (WHERE type = 'sale') AS first_sale, count(*) FILTER (WHERE type = 'sale') AS sales,
       (epoch_us(min(block_time) FILTER (WHERE type = 'sale')) - epoch_us(min(block_time) FILTER (WHERE type = 'mint'))) / 86400000000.0 AS days_to_first_sale
FROM ev GROUP BY 1, 2
