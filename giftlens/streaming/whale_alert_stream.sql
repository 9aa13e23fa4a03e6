-- Wallets with at least 10 on-time purchases in a one-hour window starting on a 15-minute mark.
WITH ev AS (
    SELECT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano,
           min(ingested_at) AS first_in
    FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)
    GROUP BY ALL
),
p AS (SELECT * FROM ev WHERE owner_address IS NOT NULL AND epoch_us(first_in) - epoch_us(block_time) <= 21600000000),
w AS (
    SELECT owner_address AS wallet, time_bucket(INTERVAL 15 MINUTE, block_time) - k * INTERVAL 15 MINUTE AS window_start, block_time
    FROM p, range(4) r(k)
)
SELECT wallet, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS buys,
       min(block_time) AS first_buy, max(block_time) AS last_buy
FROM w GROUP BY 1, 2 HAVING count(*) >= 10
