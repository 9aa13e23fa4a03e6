-- Weekly marketplace share; a message is labelled through an OR join on either side.
WITH trades AS (
    SELECT DISTINCT tx_hash, block_time, collection_address, owner_address AS buyer, prev_owner AS seller
    FROM nft_events
    WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)
      AND block_time >= TIMESTAMP '2025-08-01 00:00:00'
),
mp AS (SELECT label, address FROM marketplace_addresses WHERE address IS NOT NULL),
tx_labels AS (
    SELECT DISTINCT m.tx_hash, coalesce(mp.label, 'Other/Unknown') AS marketplace
    FROM messages m LEFT JOIN mp ON m.source = mp.address OR m.destination = mp.address
    WHERE m.tx_hash IN (SELECT tx_hash FROM trades)
),
pairs AS (
    SELECT t.*, coalesce(l.marketplace, 'Other/Unknown') AS marketplace
    FROM trades t LEFT JOIN tx_labels l ON t.tx_hash = l.tx_hash
),
weekly AS (
    SELECT CAST(date_trunc('week', block_time) AS DATE) AS week, marketplace, count(*) AS trade_count,
           count(DISTINCT collection_address) AS active_collections, count(DISTINCT buyer) AS unique_buyers
    FROM pairs GROUP BY 1, 2
)
SELECT week, marketplace, trade_count, active_collections, unique_buyers,
       round(CAST(100.0 * (trade_count::DOUBLE / sum(trade_count) OVER (PARTITION BY week)) AS DECIMAL(38, 12)), 2)::DOUBLE AS pct_market_share
FROM weekly
