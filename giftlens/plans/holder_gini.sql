-- Gini coefficient of positive net holdings from all ordered wallet pairs.
WITH sales AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)),
buys AS (SELECT owner_address AS wallet, count(*) AS buys FROM sales GROUP BY 1),
sells AS (SELECT prev_owner AS wallet, count(*) AS sells FROM sales WHERE prev_owner IS NOT NULL GROUP BY 1),
net AS (
    SELECT coalesce(b.wallet, s.wallet) AS wallet, coalesce(b.buys, 0) AS buys, coalesce(s.sells, 0) AS sells,
           coalesce(b.buys, 0) - coalesce(s.sells, 0) AS net_holdings
    FROM buys b FULL OUTER JOIN sells s ON b.wallet = s.wallet
    WHERE coalesce(b.buys, 0) - coalesce(s.sells, 0) > 0
),
stats AS (SELECT count(*) AS n, sum(net_holdings) AS total FROM net),
pairs AS (SELECT sum(abs(a.net_holdings - b.net_holdings)) AS d FROM net a CROSS JOIN net b)
SELECT n AS wallets, CAST(total AS BIGINT) AS total_holdings,
       CASE WHEN n = 0 THEN NULL ELSE d::DOUBLE / (2.0 * n * total) END AS gini
FROM stats, pairs
