-- Per event day: events, deliveries later than 24 hours, worst lag, re-delivered events.
WITH ev AS (
    SELECT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano,
           min(ingested_at) AS ingested_at, count(DISTINCT ingested_at) AS deliveries
    FROM nft_events
    WHERE type IN ('mint', 'sale', 'transfer') AND tx_hash IS NOT NULL AND block_time IS NOT NULL
      AND collection_address IS NOT NULL AND nft_id IS NOT NULL
    GROUP BY ALL
)
SELECT CAST(block_time AS DATE) AS block_day, count(*) AS events,
       count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(block_time)) / 3.6e9 > 24) AS late_events,
       max((epoch_us(ingested_at) - epoch_us(block_time)) / 3.6e9) AS max_lag_hours,
       count(*) FILTER (WHERE deliveries > 1) AS redelivered
FROM ev GROUP BY 1
