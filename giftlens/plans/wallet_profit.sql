-- Coins spent and received, profit over the latest earlier purchase, and value of current tokens per wallet.
WITH ev AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE collection_address IN (SELECT col_address FROM gift_collections)),
sales AS (SELECT * FROM ev WHERE type = 'sale'),
buys AS (SELECT owner_address AS wallet, collection_address, nft_id, block_time, max(price_nano) AS cost FROM sales WHERE owner_address IS NOT NULL GROUP BY ALL),
costed AS (
    SELECT s.prev_owner AS wallet, s.price_nano, arg_max_null(b.cost, b.block_time) AS cost
    FROM (SELECT row_number() OVER () AS id, * FROM sales WHERE prev_owner IS NOT NULL) s
    LEFT JOIN buys b ON b.wallet = s.prev_owner AND b.collection_address = s.collection_address AND b.nft_id = s.nft_id AND b.block_time < s.block_time
    GROUP BY s.id, s.prev_owner, s.price_nano),
medians AS (SELECT collection_address, quantile_disc(price_nano, 0.5) AS m FROM sales WHERE price_nano IS NOT NULL AND block_time >= TIMESTAMP '2025-12-02' GROUP BY 1),
last AS (SELECT collection_address, nft_id, max(block_time) AS t FROM ev GROUP BY 1, 2),
owners AS (SELECT collection_address, nft_id, max(owner_address COLLATE "C") AS wallet FROM ev JOIN last USING (collection_address, nft_id) WHERE block_time = t GROUP BY 1, 2),
wallets AS (SELECT owner_address AS wallet FROM sales UNION SELECT prev_owner FROM sales UNION SELECT wallet FROM owners),
spent AS (SELECT owner_address AS wallet, sum(price_nano) AS v FROM sales GROUP BY 1),
sold AS (SELECT wallet, sum(price_nano) AS v, count(price_nano - cost) AS n, sum(price_nano - cost) AS gain FROM costed GROUP BY 1),
held AS (SELECT wallet, count(*) AS n, sum(m) AS v FROM owners LEFT JOIN medians USING (collection_address) GROUP BY 1)
SELECT w.wallet, coalesce(spent.v, 0)::BIGINT AS spent_nano, coalesce(sold.v, 0)::BIGINT AS received_nano, coalesce(sold.n, 0) AS resales,
       coalesce(gain, 0)::BIGINT AS realised_nano, coalesce(held.n, 0) AS tokens_held, coalesce(held.v, 0)::BIGINT AS holdings_nano,
       coalesce(held.v, 0) / 1e9 * (SELECT arg_max(rate, rate_day) FROM coin_rates WHERE currency = 'CNY' AND rate_day <= DATE '2026-01-01') AS holdings_cny
FROM wallets w LEFT JOIN spent USING (wallet) LEFT JOIN sold USING (wallet) LEFT JOIN held USING (wallet)
WHERE w.wallet IS NOT NULL
