-- Traits listed in each token's current metadata document.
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
)
SELECT * FROM traits
