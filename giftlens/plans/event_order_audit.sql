-- Per collection with a sale: tokens sold before or without a mint, sales missing buyer, seller or price.
WITH ev AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE collection_address IN (SELECT col_address FROM gift_collections)),
tok AS (
    SELECT collection_address, nft_id, min(block_time) FILTER (WHERE type = 'mint') AS mint_time,
           min(block_time) FILTER (WHERE type = 'sale') AS first_sale
    FROM ev GROUP BY 1, 2
),
t AS (
    SELECT collection_address, count(*) FILTER (WHERE first_sale IS NOT NULL) AS tokens_sold,
           count(*) FILTER (WHERE first_sale < mint_time) AS sold_before_mint,
           count(*) FILTER (WHERE first_sale IS NOT NULL AND mint_time IS NULL) AS sold_without_mint
    FROM tok GROUP BY 1
),
s AS (
    SELECT collection_address, count(*) FILTER (WHERE owner_address IS NULL) AS sales_null_buyer,
           count(*) FILTER (WHERE prev_owner IS NULL) AS sales_null_seller,
           count(*) FILTER (WHERE price_nano IS NULL) AS sales_null_price
    FROM ev WHERE type = 'sale' GROUP BY 1
)
SELECT s.collection_address, t.tokens_sold, t.sold_before_mint, t.sold_without_mint,
       s.sales_null_buyer, s.sales_null_seller, s.sales_null_price
FROM s JOIN t ON s.collection_address = t.collection_address
