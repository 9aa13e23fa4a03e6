-- Per collection: wallets with positive net position, their holdings and the top-10 share.
WITH sales AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)),
buys AS (SELECT collection_address, owner_address AS wallet, count(*) AS b FROM sales GROUP BY 1, 2),
sells AS (SELECT collection_address, prev_owner AS wallet, count(*) AS s FROM sales WHERE prev_owner IS NOT NULL GROUP BY 1, 2),
net AS (
    SELECT coalesce(b.collection_address, s.collection_address) AS collection_address,
           coalesce(b.b, 0) - coalesce(s.s, 0) AS net
    FROM buys b FULL OUTER JOIN sells s ON b.collection_address = s.collection_address AND b.wallet = s.wallet
    WHERE coalesce(b.b, 0) - coalesce(s.s, 0) > 0
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY collection_address ORDER BY net DESC) AS rn FROM net)
SELECT collection_address, count(*) AS holders, CAST(sum(net) AS BIGINT) AS holdings,
       CAST(sum(net) FILTER (WHERE rn <= 10) AS BIGINT) AS top10_holdings,
       round(CAST(100.0 * (sum(net) FILTER (WHERE rn <= 10)::DOUBLE / sum(net)) AS DECIMAL(38, 12)), 2)::DOUBLE AS top10_pct
FROM ranked GROUP BY 1
