-- Fee, royalty and seller's proceeds of each sale transaction beside its recorded price.
WITH s AS (SELECT DISTINCT tx_hash, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events
           WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)),
tx AS (SELECT tx_hash, count(*) AS sales, CASE WHEN count(*) = count(price_nano) THEN sum(price_nano)::BIGINT END AS price_nano FROM s GROUP BY 1),
t AS (SELECT transfer_id, any_value(tx_hash) AS tx_hash, any_value(destination) AS d, any_value(value_nano) AS v FROM coin_transfers GROUP BY 1),
c AS (SELECT tx_hash, v, CASE WHEN d IN (SELECT address FROM fee_accounts WHERE kind = 'marketplace') THEN 1
                              WHEN d IN (SELECT address FROM fee_accounts WHERE kind = 'royalty') THEN 2
                              WHEN (tx_hash, d) IN (SELECT (tx_hash, prev_owner) FROM s WHERE prev_owner IS NOT NULL) THEN 3 END AS k FROM t),
sums AS (SELECT tx_hash, count(*) AS n, coalesce(sum(v) FILTER (k = 1), 0)::BIGINT AS fee, coalesce(sum(v) FILTER (k = 2), 0)::BIGINT AS royalty,
                coalesce(sum(v) FILTER (k = 3), 0)::BIGINT AS seller FROM c GROUP BY 1)
SELECT tx_hash, sales, price_nano, coalesce(n, 0) AS transfers, coalesce(fee, 0) AS fee_nano, coalesce(royalty, 0) AS royalty_nano,
       coalesce(seller, 0) AS seller_nano, price_nano - fee - royalty - seller AS gap_nano
FROM tx LEFT JOIN sums USING (tx_hash)
