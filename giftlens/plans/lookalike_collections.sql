-- Unlisted collections with tokens named like a listed collection.
WITH keyed AS (SELECT DISTINCT collection_address AS c, nft_id, lower(regexp_replace(regexp_replace(name, '[\s\p{Z}]+', '', 'g'), '#[0-9]+$', '')) AS k FROM nft_metadata
               WHERE collection_address NOT IN (SELECT col_address FROM gift_collections WHERE col_address IS NOT NULL)),
listed AS (SELECT lower(regexp_replace(regexp_replace(name, '[\s\p{Z}]+', '', 'g'), '#[0-9]+$', '')) AS k, count(DISTINCT trim(col_address)) AS n
           FROM gift_collections WHERE name IS NOT NULL GROUP BY 1 HAVING k <> ''),
s AS (SELECT DISTINCT tx_hash, block_time, collection_address AS c, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE type = 'sale'),
sold AS (SELECT c, nft_id, count(*) AS sales FROM s GROUP BY 1, 2)
SELECT c AS collection_address, k AS name_key, count(*) AS tokens, any_value(n) AS listed_collections, coalesce(sum(sales), 0)::BIGINT AS sales
FROM keyed JOIN listed USING (k) LEFT JOIN sold USING (c, nft_id) GROUP BY 1, 2
