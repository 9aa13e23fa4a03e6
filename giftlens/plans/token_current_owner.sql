-- Owner of each in-scope token after its latest event.
WITH ev AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE collection_address IN (SELECT col_address FROM gift_collections)),
last AS (SELECT collection_address, nft_id, max(block_time) AS last_event_time, count(*) AS events FROM ev GROUP BY 1, 2)
SELECT l.collection_address, l.nft_id,
       (SELECT max(e.owner_address COLLATE "C") FROM ev e WHERE e.collection_address = l.collection_address
          AND e.nft_id = l.nft_id AND e.block_time = l.last_event_time) AS owner_address,
       l.last_event_time, l.events
FROM last l
