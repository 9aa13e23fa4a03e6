-- Whale leaderboard rows with the sorted distinct non-marketplace tags of each wallet.
WITH sales AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)),
buys AS (SELECT owner_address AS wallet, count(*) AS total_buys FROM sales GROUP BY 1),
sells AS (SELECT prev_owner AS wallet, count(*) AS total_sells FROM sales WHERE prev_owner IS NOT NULL GROUP BY 1),
board AS (
    SELECT b.wallet, b.total_buys + coalesce(s.total_sells, 0) AS total_trades,
           CASE WHEN b.total_buys >= 500 THEN '超级鲸鱼' WHEN b.total_buys >= 100 THEN '大鲸鱼'
                WHEN b.total_buys >= 30 THEN '中型交易者' ELSE '散户' END AS whale_tier
    FROM buys b LEFT JOIN sells s ON b.wallet = s.wallet
    WHERE b.total_buys >= 10
    ORDER BY total_trades DESC, b.wallet COLLATE "C" ASC NULLS LAST
    LIMIT 200
),
tags AS (
    SELECT address, string_agg(namespace, ',' ORDER BY namespace COLLATE "C") AS tags
    FROM (SELECT DISTINCT address, namespace FROM address_labels WHERE label_type <> 'marketplace')
    GROUP BY 1
)
SELECT b.wallet, b.total_trades, b.whale_tier, t.tags FROM board b LEFT JOIN tags t ON b.wallet = t.address
