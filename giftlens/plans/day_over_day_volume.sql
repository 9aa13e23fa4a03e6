-- Older daily overview: unrounded 30-row mean and change against the previous row.
WITH ev AS (
    SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano
    FROM nft_events WHERE collection_address IN (SELECT col_address FROM gift_collections)
      AND block_time >= TIMESTAMP '2025-08-01 00:00:00'
),
t AS (
    SELECT CAST(block_time AS DATE) AS trade_date, count(*) AS trade_count, count(DISTINCT collection_address) AS active_collections,
           count(DISTINCT owner_address) AS unique_buyers, count(DISTINCT prev_owner) AS unique_sellers
    FROM ev WHERE type = 'sale' GROUP BY 1
),
m AS (SELECT CAST(block_time AS DATE) AS trade_date, count(*) AS mint_count, count(DISTINCT collection_address) AS minting_collections FROM ev WHERE type = 'mint' GROUP BY 1)
SELECT t.*, coalesce(m.mint_count, 0) AS mint_count, coalesce(m.minting_collections, 0) AS minting_collections,
       avg(t.trade_count) OVER (ORDER BY t.trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS trade_count_30d_ma,
       t.trade_count - lag(t.trade_count) OVER (ORDER BY t.trade_date) AS trade_count_change
FROM t LEFT JOIN m ON t.trade_date = m.trade_date
