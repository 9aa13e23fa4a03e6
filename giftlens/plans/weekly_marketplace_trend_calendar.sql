-- Weekly trades per marketplace on every calendar week between the first and last week with a sale.
WITH sales AS (
    SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano
    FROM nft_events
    WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)
      AND block_time >= TIMESTAMP '2025-08-01 00:00:00'
),
mp AS (SELECT label, address FROM marketplace_addresses WHERE address IS NOT NULL),
hits AS (
    SELECT m.tx_hash, max(mp.label COLLATE "C") AS marketplace
    FROM messages m JOIN mp ON m.source = mp.address OR m.destination = mp.address GROUP BY 1
),
weekly AS (
    SELECT CAST(date_trunc('week', s.block_time) AS DATE) AS week, coalesce(h.marketplace, 'Other') AS marketplace, count(*) AS trades
    FROM sales s LEFT JOIN hits h ON s.tx_hash = h.tx_hash GROUP BY 1, 2
),
weeks AS (
    SELECT CAST(w AS DATE) AS week
    FROM (SELECT min(week) AS lo, max(week) AS hi FROM weekly), generate_series(lo, hi, INTERVAL 7 DAY) AS g(w)
),
grid AS (
    SELECT w.week, k.marketplace, coalesce(x.trades, 0) AS trades
    FROM weeks w CROSS JOIN (SELECT DISTINCT marketplace FROM weekly) k
    LEFT JOIN weekly x ON x.week = w.week AND x.marketplace = k.marketplace
)
SELECT week, marketplace, trades,
       round(CAST(100.0 * (trades::DOUBLE / sum(trades) OVER (PARTITION BY week)) AS DECIMAL(38, 12)), 2)::DOUBLE AS pct_share,
       trades - lag(trades) OVER (PARTITION BY marketplace ORDER BY week) AS wow_change
FROM grid
