-- Daily sales on every calendar day between the first and last sale day.
WITH ev AS (
    SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano
    FROM nft_events WHERE collection_address IN (SELECT col_address FROM gift_collections)
      AND block_time >= TIMESTAMP '2025-08-01 00:00:00'
),
t AS (SELECT CAST(block_time AS DATE) AS trade_date, count(*) AS n, count(DISTINCT owner_address) AS b FROM ev WHERE type = 'sale' GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS DATE) AS trade_date FROM t),
g AS (SELECT d.trade_date, coalesce(t.n, 0) AS trade_count, coalesce(t.b, 0) AS unique_buyers FROM days d LEFT JOIN t ON d.trade_date = t.trade_date)
SELECT trade_date, trade_count, unique_buyers,
       round(CAST(avg(trade_count) OVER (ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(38, 12)), 1)::DOUBLE AS trade_count_7d_ma,
       round(CAST(avg(trade_count) OVER (ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS DECIMAL(38, 12)), 1)::DOUBLE AS trade_count_30d_ma,
       trade_count - (SELECT g2.trade_count FROM g g2 WHERE g2.trade_date = g.trade_date - INTERVAL 7 DAY) AS trade_count_wow_change
FROM g
