-- Collections in valid events that are not on the community list.
WITH ev AS (
    SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano
    FROM nft_events
    WHERE type IN ('mint', 'sale', 'transfer') AND tx_hash IS NOT NULL AND block_time IS NOT NULL
      AND collection_address IS NOT NULL AND nft_id IS NOT NULL
)
SELECT collection_address, count(*) AS events, count(*) FILTER (WHERE type = 'sale') AS sales,
       min(block_time) AS first_seen, max(block_time) AS last_seen
FROM ev WHERE collection_address NOT IN (SELECT col_address FROM gift_collections WHERE col_address IS NOT NULL)
GROUP BY 1
