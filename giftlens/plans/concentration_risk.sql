-- Top-10 and top-100 shares of net holdings with the risk reading.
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
total AS (SELECT sum(net_holdings) AS t FROM net),
s AS (
    SELECT round(CAST(100.0 * ((SELECT sum(net_holdings) FROM ranked WHERE rn <= 10)::DOUBLE / (SELECT t FROM total)) AS DECIMAL(38, 12)), 2)::DOUBLE AS top10_pct,
           round(CAST(100.0 * ((SELECT sum(net_holdings) FROM ranked WHERE rn <= 100)::DOUBLE / (SELECT t FROM total)) AS DECIMAL(38, 12)), 2)::DOUBLE AS top100_pct
)
SELECT top10_pct, top100_pct,
       CASE WHEN top10_pct IS NULL OR top100_pct IS NULL THEN NULL WHEN top10_pct > 50 THEN 'high'
            WHEN top100_pct < 20 THEN 'healthy' ELSE 'moderate' END AS risk_level
FROM s
