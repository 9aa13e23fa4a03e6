-- Newest metadata snapshot of each token and its number of snapshots.
WITH latest AS (
    SELECT nft_id, arg_max(collection_address, updated_at) AS collection_address, arg_max(item_index, updated_at) AS item_index,
           arg_max(name, updated_at) AS name, arg_max(content_json, updated_at) AS content_json, max(updated_at) AS updated_at,
           count(DISTINCT updated_at) AS versions
    FROM nft_metadata GROUP BY 1
)
SELECT * FROM latest
