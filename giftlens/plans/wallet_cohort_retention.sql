-- Weekly cohorts of first-time in-scope buyers; how many buy again in the next week and within four weeks (as_of 2026-01-01).
WITH sales AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections) AND owner_address IS NOT NULL),
buys AS (SELECT owner_address AS wallet, CAST(date_trunc('week', block_time) AS DATE) AS week FROM sales),
firsts AS (SELECT wallet, min(week) AS cohort_week FROM buys GROUP BY 1),
flags AS (
    SELECT f.wallet, f.cohort_week,
           EXISTS (SELECT 1 FROM buys b WHERE b.wallet = f.wallet AND b.week = f.cohort_week + INTERVAL 7 DAY) AS nxt,
           EXISTS (SELECT 1 FROM buys b WHERE b.wallet = f.wallet AND b.week > f.cohort_week AND b.week <= f.cohort_week + INTERVAL 28 DAY) AS within
    FROM firsts f
)
SELECT cohort_week, count(*) AS new_buyers,
       count(*) FILTER (WHERE nxt) AS returned_next_week,
       count(*) FILTER (WHERE within) AS returned_within_horizon,
       round(100.0 * count(*) FILTER (WHERE nxt) / count(*), 2) AS retention_next_week_pct,
       round(100.0 * count(*) FILTER (WHERE within) / count(*), 2) AS retention_within_horizon_pct,
       cohort_week + INTERVAL 35 DAY <= DATE '2026-01-01' AS horizon_complete
FROM flags GROUP BY cohort_week
