-- Floor price per collection and trait value over priced sales of the 30 days before 2026-01-01.
WITH latest AS (
    SELECT nft_id, arg_max(collection_address, updated_at) AS collection_address, arg_max(item_index, updated_at) AS item_index,
           arg_max(name, updated_at) AS name, arg_max(content_json, updated_at) AS content_json, max(updated_at) AS updated_at,
           count(DISTINCT updated_at) AS versions
    FROM nft_metadata GROUP BY 1
),
traits AS (
    SELECT nft_id, collection_address, a.trait_type, a.value, a.rarity_per_mille
    FROM (
        SELECT nft_id, collection_address,
               unnest(from_json(content_json -> 'attributes', '[{"trait_type":"VARCHAR","value":"VARCHAR","rarity_per_mille":"BIGINT"}]')) AS a
        FROM latest WHERE content_json IS NOT NULL AND json_valid(content_json) AND json_type(content_json) = 'OBJECT'
    )
    WHERE a.trait_type IS NOT NULL
),
sales AS (
    SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano
    FROM nft_events WHERE type = 'sale' AND price_nano IS NOT NULL
      AND collection_address IN (SELECT col_address FROM gift_collections)
      AND block_time >= TIMESTAMP '2025-12-02 00:00:00'
)
SELECT s.collection_address, t.trait_type, t.value, min(s.price_nano) / 1e9 AS floor_coin, count(*) AS sales,
       count(DISTINCT s.nft_id) AS tokens
FROM sales s JOIN traits t ON s.nft_id = t.nft_id GROUP BY 1, 2, 3
