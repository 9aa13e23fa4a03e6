-- Weekly mint cohorts with flip rates and the sentiment reading.
WITH ev AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE collection_address IN (SELECT col_address FROM gift_collections)),
mints AS (SELECT collection_address, nft_id, min(block_time) AS mint_time FROM ev WHERE type = 'mint' GROUP BY 1, 2),
first_sales AS (SELECT collection_address, nft_id, min(block_time) AS first_sale FROM ev WHERE type = 'sale' GROUP BY 1, 2),
tok AS (
    SELECT m.nft_id, m.mint_time, s.first_sale, CAST(date_trunc('week', m.mint_time) AS DATE) AS week
    FROM mints m LEFT JOIN first_sales s ON m.collection_address = s.collection_address AND m.nft_id = s.nft_id
),
c AS (
    SELECT week, count(DISTINCT nft_id) AS total_minted,
           count(DISTINCT CASE WHEN first_sale IS NOT NULL THEN nft_id END) AS ever_traded,
           count(DISTINCT CASE WHEN first_sale <= mint_time + INTERVAL 7 DAY THEN nft_id END) AS traded_within_7d,
           count(DISTINCT CASE WHEN first_sale <= mint_time + INTERVAL 30 DAY THEN nft_id END) AS traded_within_30d
    FROM tok WHERE week >= DATE '2025-08-01' GROUP BY 1
),
f AS (
    SELECT week, total_minted, ever_traded, round(CAST(100.0 * (ever_traded::DOUBLE / total_minted) AS DECIMAL(38, 12)), 2)::DOUBLE AS pct_ever_traded,
           traded_within_7d, round(CAST(100.0 * (traded_within_7d::DOUBLE / total_minted) AS DECIMAL(38, 12)), 2)::DOUBLE AS pct_7d_flip,
           traded_within_30d, round(CAST(100.0 * (traded_within_30d::DOUBLE / total_minted) AS DECIMAL(38, 12)), 2)::DOUBLE AS pct_30d_flip
    FROM c
)
SELECT *, CASE WHEN pct_7d_flip > 50 THEN '🔥 高度投机' WHEN pct_7d_flip > 20 THEN '🔶 交易活跃'
               WHEN pct_7d_flip > 5 THEN '🟢 正常流通' ELSE '⚪ 收藏主导' END AS market_sentiment
FROM f
