-- Top 200 wallets with at least 10 buys by total trades; buyer and seller statistics joined by a full outer join.
WITH sales AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)),
buys AS (
    SELECT owner_address AS wallet, count(*) AS total_buys,
           count(*) FILTER (WHERE block_time >= TIMESTAMP '2025-12-25 00:00:00') AS buys_7d,
           count(*) FILTER (WHERE block_time >= TIMESTAMP '2025-12-02 00:00:00') AS buys_30d,
           count(DISTINCT collection_address) AS collections_active,
           min(block_time) AS first_trade, max(block_time) AS last_trade
    FROM sales GROUP BY 1
),
sells AS (
    SELECT prev_owner AS wallet, count(*) AS total_sells,
           count(*) FILTER (WHERE block_time >= TIMESTAMP '2025-12-02 00:00:00') AS sells_30d
    FROM sales WHERE prev_owner IS NOT NULL GROUP BY 1
),
j AS (
    SELECT coalesce(b.wallet, s.wallet) AS wallet, coalesce(b.total_buys, 0) AS total_buys,
           coalesce(s.total_sells, 0) AS total_sells, coalesce(b.buys_7d, 0) AS buys_7d,
           coalesce(b.buys_30d, 0) AS buys_30d, coalesce(s.sells_30d, 0) AS sells_30d,
           coalesce(b.collections_active, 0) AS collections_active, b.first_trade, b.last_trade
    FROM buys b FULL OUTER JOIN sells s ON b.wallet = s.wallet
)
SELECT wallet, total_buys, total_sells, total_buys + total_sells AS total_trades, buys_7d, buys_30d, sells_30d,
       collections_active,
       round(CAST(total_buys::DOUBLE / nullif(total_sells, 0) AS DECIMAL(38, 12)), 2)::DOUBLE AS buy_sell_ratio,
       CASE WHEN total_buys >= 500 THEN '超级鲸鱼' WHEN total_buys >= 100 THEN '大鲸鱼'
            WHEN total_buys >= 30 THEN '中型交易者' ELSE '散户' END AS whale_tier,
       CASE WHEN buys_30d + sells_30d > 0 THEN '活跃' ELSE '休眠' END AS status,
       first_trade, last_trade,
       CAST(DATE '2026-01-01' - CAST(last_trade AS DATE) AS INTEGER) AS days_since_active
FROM j WHERE total_buys >= 10
ORDER BY total_trades DESC, wallet COLLATE "C" ASC NULLS LAST
LIMIT 200
