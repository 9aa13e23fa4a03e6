-- Daily in-scope sales whose first delivery came within 48 hours of the block time.
WITH ev AS (
    SELECT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano,
           min(ingested_at) AS first_in
    FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)
    GROUP BY ALL
)
SELECT CAST(block_time AS DATE) AS day, count(*) AS sales, count(DISTINCT owner_address) AS buyers,
       count(DISTINCT collection_address) AS collections
FROM ev WHERE epoch_us(first_in) - epoch_us(block_time) <= 172800000000 GROUP BY 1
