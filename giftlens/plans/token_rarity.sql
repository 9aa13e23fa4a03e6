-- Tokens ranked within their collection by the sum of their traits' inverse shares.
WITH latest AS (SELECT nft_id, max(struct_pack(t := updated_at, c := collection_address, i := item_index, n := name, j := content_json)) AS s FROM nft_metadata GROUP BY 1),
docs AS (SELECT nft_id, s.c AS c, s.j AS j FROM latest WHERE json_valid(s.j)),
traits AS (SELECT nft_id, c, json_extract_string(a, '$.trait_type') AS k, json_extract_string(a, '$.value') AS v
           FROM (SELECT nft_id, c, unnest(json_extract(j, '$.attributes[*]')) AS a FROM docs) WHERE k IS NOT NULL AND v IS NOT NULL),
having_ AS (SELECT c, k, v, count(DISTINCT nft_id) AS n FROM traits GROUP BY 1, 2, 3),
every_ AS (SELECT c, k, count(DISTINCT nft_id) AS m FROM traits GROUP BY 1, 2),
scores AS (SELECT c, nft_id, count(*) AS traits, round(sum(m::DOUBLE / n), 6) AS score FROM traits JOIN having_ USING (c, k, v) JOIN every_ USING (c, k) GROUP BY 1, 2)
SELECT c AS collection_address, nft_id, traits, score AS rarity_score, rank() OVER (PARTITION BY c ORDER BY score DESC) AS rarity_rank,
       100.0::DOUBLE * rarity_rank / count(*) OVER (PARTITION BY c) AS top_pct
FROM scores
