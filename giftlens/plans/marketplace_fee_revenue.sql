-- Marketplace fees per week and account owner in coins and at the day's CNY rate.
WITH s AS (SELECT DISTINCT tx_hash, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events
           WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)),
tx AS (SELECT tx_hash, min(block_time) AS sold_at, CASE WHEN count(*) = count(price_nano) THEN sum(price_nano) END AS price FROM s GROUP BY 1
       HAVING min(block_time) >= TIMESTAMP '2025-08-01'),
t AS (SELECT DISTINCT transfer_id, tx_hash, destination, value_nano FROM coin_transfers),
royalty AS (SELECT tx_hash, sum(value_nano) AS r FROM t WHERE destination IN (SELECT address FROM fee_accounts WHERE kind = 'royalty')
              AND destination NOT IN (SELECT address FROM fee_accounts WHERE kind = 'marketplace') GROUP BY 1),
fees AS (SELECT tx_hash, owner, sum(value_nano) AS fee FROM t JOIN fee_accounts ON destination = address AND kind = 'marketplace' GROUP BY 1, 2),
priced AS (SELECT *, (SELECT arg_max(rate, rate_day) FROM coin_rates WHERE currency = 'CNY' AND rate_day <= tx.sold_at::DATE) AS rate
           FROM fees JOIN tx USING (tx_hash) LEFT JOIN royalty USING (tx_hash))
SELECT date_trunc('week', sold_at)::DATE AS week, owner AS marketplace, count(*) AS sale_txs, sum(fee) / 1e9 AS fee_coin,
       coalesce(sum(fee / 1e9 * rate), 0) AS fee_cny, coalesce(sum(r), 0) / 1e9 AS royalty_coin,
       100.0 * (sum(fee) FILTER (price IS NOT NULL))::DOUBLE / nullif(sum(price), 0)::DOUBLE AS fee_pct
FROM priced GROUP BY 1, 2
