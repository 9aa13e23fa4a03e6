-- Share of each trait value among a collection's tokens having that trait type.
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
v AS (SELECT collection_address, trait_type, value, count(DISTINCT nft_id) AS tokens FROM traits GROUP BY 1, 2, 3),
b AS (SELECT collection_address, trait_type, count(DISTINCT nft_id) AS base FROM traits GROUP BY 1, 2)
SELECT v.collection_address, v.trait_type, v.value, v.tokens, round(CAST(100.0 * (v.tokens::DOUBLE / b.base) AS DECIMAL(38, 12)), 2)::DOUBLE AS pct_of_collection
FROM v JOIN b ON v.collection_address = b.collection_address AND v.trait_type = b.trait_type
