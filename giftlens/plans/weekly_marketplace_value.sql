-- Weekly sale value per marketplace in coins and in yuan at the rate of each sale's day.
WITH sales AS (
    SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano
    FROM nft_events
    WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)
      AND block_time >= TIMESTAMP '2025-08-01 00:00:00'
),
mp AS (SELECT label, address FROM marketplace_addresses WHERE address IS NOT NULL),
hits AS (
    SELECT m.tx_hash, max(mp.label COLLATE "C") AS marketplace
    FROM messages m JOIN mp ON m.source = mp.address OR m.destination = mp.address GROUP BY 1
),
cny AS (SELECT rate_day, rate FROM coin_rates WHERE currency = 'CNY'),
priced AS (
    SELECT s.*, coalesce(h.marketplace, 'Other') AS marketplace,
           (SELECT c.rate FROM cny c WHERE c.rate_day <= CAST(s.block_time AS DATE) ORDER BY c.rate_day DESC LIMIT 1) AS rate
    FROM sales s LEFT JOIN hits h ON s.tx_hash = h.tx_hash
)
SELECT CAST(date_trunc('week', block_time) AS DATE) AS week, marketplace, count(*) AS trades,
       count(price_nano) AS priced, sum(price_nano / 1e9) AS volume_coin,
       sum(price_nano / 1e9 * rate) AS volume_cny,
       sum(price_nano / 1e9) / nullif(count(price_nano), 0) AS avg_price_coin
FROM priced GROUP BY 1, 2
