-- Funnel over (collection, token) pairs; only sales at or after the mint count; completeness flags.
WITH ev AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE collection_address IN (SELECT col_address FROM gift_collections)),
mints AS (SELECT collection_address, nft_id, min(block_time) AS mint_time FROM ev WHERE type = 'mint' GROUP BY 1, 2),
tok AS (
    SELECT m.*, CAST(date_trunc('week', m.mint_time) AS DATE) AS week,
           (SELECT min(e.block_time) FROM ev e WHERE e.type = 'sale' AND e.collection_address = m.collection_address
              AND e.nft_id = m.nft_id AND e.block_time >= m.mint_time) AS first_sale
    FROM mints m
),
c AS (
    SELECT week, count(*) AS total_minted, count(first_sale) AS ever_traded,
           count(*) FILTER (WHERE first_sale <= mint_time + INTERVAL 7 DAY) AS traded_within_7d,
           count(*) FILTER (WHERE first_sale <= mint_time + INTERVAL 30 DAY) AS traded_within_30d
    FROM tok WHERE week >= DATE '2025-08-01' GROUP BY 1
)
SELECT week, total_minted, ever_traded, traded_within_7d, traded_within_30d,
       round(CAST(100.0 * (traded_within_7d::DOUBLE / total_minted) AS DECIMAL(38, 12)), 2)::DOUBLE AS pct_7d_flip,
       round(CAST(100.0 * (traded_within_30d::DOUBLE / total_minted) AS DECIMAL(38, 12)), 2)::DOUBLE AS pct_30d_flip,
       week + INTERVAL 14 DAY <= DATE '2026-01-01' AS cohort_complete_7d,
       week + INTERVAL 37 DAY <= DATE '2026-01-01' AS cohort_complete_30d
FROM c
