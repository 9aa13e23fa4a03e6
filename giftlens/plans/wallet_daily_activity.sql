-- Per wallet and day: buys, sells, collections bought, first and last buy.
WITH sales AS (
    SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano
    FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)
),
b AS (
    SELECT owner_address AS wallet, CAST(block_time AS DATE) AS day, count(*) AS buys,
           count(DISTINCT collection_address) AS collections_bought, min(block_time) AS first_buy, max(block_time) AS last_buy
    FROM sales GROUP BY 1, 2
),
s AS (SELECT prev_owner AS wallet, CAST(block_time AS DATE) AS day, count(*) AS sells FROM sales WHERE prev_owner IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(b.wallet, s.wallet) AS wallet, coalesce(b.day, s.day) AS day, coalesce(b.buys, 0) AS buys,
       coalesce(s.sells, 0) AS sells, coalesce(b.collections_bought, 0) AS collections_bought, b.first_buy, b.last_buy
FROM b FULL OUTER JOIN s ON b.wallet = s.wallet AND b.day = s.day
