-- Older segments: wallets whose holding is at least the N-th largest value (ties enlarge a segment).
WITH sales AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)),
buys AS (SELECT owner_address AS wallet, count(*) AS buys FROM sales GROUP BY 1),
sells AS (SELECT prev_owner AS wallet, count(*) AS sells FROM sales WHERE prev_owner IS NOT NULL GROUP BY 1),
net AS (
    SELECT coalesce(b.wallet, s.wallet) AS wallet, coalesce(b.buys, 0) AS buys, coalesce(s.sells, 0) AS sells,
           coalesce(b.buys, 0) - coalesce(s.sells, 0) AS net_holdings
    FROM buys b FULL OUTER JOIN sells s ON b.wallet = s.wallet
    WHERE coalesce(b.buys, 0) - coalesce(s.sells, 0) > 0
),
ranked AS (SELECT net_holdings, row_number() OVER (ORDER BY net_holdings DESC) AS rn, count(*) OVER () AS n FROM net),
cut AS (
    SELECT (SELECT net_holdings FROM ranked WHERE rn = least(10, n) LIMIT 1) AS v10,
           (SELECT net_holdings FROM ranked WHERE rn = least(50, n) LIMIT 1) AS v50,
           (SELECT net_holdings FROM ranked WHERE rn = least(100, n) LIMIT 1) AS v100
    FROM (SELECT max(n) AS n FROM ranked)
),
total AS (SELECT sum(net_holdings) AS t FROM net)
SELECT 'Top 10 wallets' AS segment, CAST(sum(net_holdings) AS BIGINT) AS holdings_in_segment, count(*) AS wallet_count,
       100.0 * (sum(net_holdings)::DOUBLE / (SELECT t FROM total)) AS pct_of_total
FROM net WHERE net_holdings >= (SELECT v10 FROM cut)
UNION ALL
SELECT 'Top 50 wallets', CAST(sum(net_holdings) AS BIGINT), count(*), 100.0 * (sum(net_holdings)::DOUBLE / (SELECT t FROM total))
FROM net WHERE net_holdings >= (SELECT v50 FROM cut)
UNION ALL
SELECT 'Top 100 wallets', CAST(sum(net_holdings) AS BIGINT), count(*), 100.0 * (sum(net_holdings)::DOUBLE / (SELECT t FROM total))
FROM net WHERE net_holdings >= (SELECT v100 FROM cut)
UNION ALL
SELECT 'All wallets', CAST(sum(net_holdings) AS BIGINT), count(*), 100.0::DOUBLE FROM net
