-- Valid events, one row per event at its earliest ingestion, with the event day.
SELECT tx_hash, type, block_time, CAST(block_time AS DATE) AS block_day, collection_address, nft_id, owner_address,
       prev_owner, price_nano, min(ingested_at) AS ingested_at
FROM nft_events WHERE type IN ('mint', 'sale', 'transfer') AND tx_hash IS NOT NULL AND block_time IS NOT NULL AND collection_address IS NOT NULL AND nft_id IS NOT NULL
GROUP BY ALL
