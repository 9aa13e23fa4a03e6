-- Holdings of the top 10 / 50 / 100 wallets and of all wallets, one union branch per segment.
WITH sales AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)),
buys AS (SELECT owner_address AS wallet, count(*) AS buys FROM sales GROUP BY 1),
sells AS (SELECT prev_owner AS wallet, count(*) AS sells FROM sales WHERE prev_owner IS NOT NULL GROUP BY 1),
net AS (
    SELECT coalesce(b.wallet, s.wallet) AS wallet, coalesce(b.buys, 0) AS buys, coalesce(s.sells, 0) AS sells,
           coalesce(b.buys, 0) - coalesce(s.sells, 0) AS net_holdings
    FROM buys b FULL OUTER JOIN sells s ON b.wallet = s.wallet
    WHERE coalesce(b.buys, 0) - coalesce(s.sells, 0) > 0
),
ranked AS (SELECT net_holdings, row_number() OVER (ORDER BY net_holdings DESC) AS rn FROM net),
total AS (SELECT sum(net_holdings) AS t FROM net)
SELECT 'Top 10' AS segment, CAST(sum(net_holdings) AS BIGINT) AS holdings, count(*) AS wallet_count,
       round(CAST(100.0 * (sum(net_holdings)::DOUBLE / (SELECT t FROM total)) AS DECIMAL(38, 12)), 2)::DOUBLE AS pct_of_total
FROM ranked WHERE rn <= 10
UNION ALL
SELECT 'Top 50', CAST(sum(net_holdings) AS BIGINT), count(*),
       round(CAST(100.0 * (sum(net_holdings)::DOUBLE / (SELECT t FROM total)) AS DECIMAL(38, 12)), 2)::DOUBLE
FROM ranked WHERE rn <= 50
UNION ALL
SELECT 'Top 100', CAST(sum(net_holdings) AS BIGINT), count(*),
       round(CAST(100.0 * (sum(net_holdings)::DOUBLE / (SELECT t FROM total)) AS DECIMAL(38, 12)), 2)::DOUBLE
FROM ranked WHERE rn <= 100
UNION ALL
SELECT 'All Wallets', CAST(sum(net_holdings) AS BIGINT), count(*), 100.0::DOUBLE FROM net
