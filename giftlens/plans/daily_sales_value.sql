-- Daily sale value in coins, yuan and dollars at the latest rate on or before the day.
WITH sales AS (
    SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano
    FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)
      AND block_time >= TIMESTAMP '2025-08-01 00:00:00'
),
d AS (
    SELECT CAST(block_time AS DATE) AS trade_date, count(*) AS trade_count, count(price_nano) AS priced_sales,
           sum(price_nano / 1e9) AS volume_coin
    FROM sales GROUP BY 1
)
SELECT trade_date, trade_count, priced_sales, volume_coin,
       volume_coin * (SELECT rate FROM coin_rates c WHERE c.currency = 'CNY' AND c.rate_day <= d.trade_date ORDER BY rate_day DESC LIMIT 1) AS volume_cny,
       volume_coin * (SELECT rate FROM coin_rates c WHERE c.currency = 'USD' AND c.rate_day <= d.trade_date ORDER BY rate_day DESC LIMIT 1) AS volume_usd
FROM d
