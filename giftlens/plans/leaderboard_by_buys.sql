-- Older leaderboard: top 200 wallets by buys, emoji tiers, status from buys only.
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
)
SELECT b.wallet, b.total_buys, coalesce(s.total_sells, 0) AS total_sells, b.buys_7d, b.buys_30d,
       coalesce(s.sells_30d, 0) AS sells_30d, b.collections_active,
       CASE WHEN b.total_buys >= 500 THEN '🐋 超级鲸鱼' WHEN b.total_buys >= 100 THEN '🐳 大鲸鱼'
            WHEN b.total_buys >= 30 THEN '🐬 中型交易者' ELSE '🐟 散户' END AS whale_tier,
       b.first_trade, b.last_trade,
       CASE WHEN b.buys_30d > 0 THEN '活跃' ELSE '休眠' END AS status
FROM buys b LEFT JOIN sells s ON b.wallet = s.wallet
WHERE b.total_buys >= 10
ORDER BY b.total_buys DESC, b.wallet COLLATE "C" ASC NULLS LAST
LIMIT 200
