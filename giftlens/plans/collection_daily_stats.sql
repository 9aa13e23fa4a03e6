-- Per collection and day with a sale or mint: sales, mints, buyers, sellers, tokens traded.
WITH ev AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE collection_address IN (SELECT col_address FROM gift_collections) AND type IN ('sale', 'mint'))
SELECT collection_address, CAST(block_time AS DATE) AS day,
       count(*) FILTER (WHERE type = 'sale') AS sales, count(*) FILTER (WHERE type = 'mint') AS mints,
       count(DISTINCT owner_address) FILTER (WHERE type = 'sale') AS buyers,
       count(DISTINCT prev_owner) FILTER (WHERE type = 'sale') AS sellers,
       count(DISTINCT nft_id) FILTER (WHERE type = 'sale') AS tokens_traded
FROM ev GROUP BY 1, 2
