-- Trades of wallets more than 30 days after their trade before, with buys and sells of the following week.
WITH s AS (SELECT DISTINCT tx_hash, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events
           WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)),
side AS (SELECT owner_address AS wallet, block_time AS t, 1 AS buy FROM s UNION ALL SELECT prev_owner, block_time, 0 FROM s),
times AS (SELECT wallet, t, lag(t) OVER (PARTITION BY wallet ORDER BY t) AS before FROM (SELECT DISTINCT wallet, t FROM side WHERE wallet IS NOT NULL)),
r AS (SELECT * FROM times WHERE t > before + INTERVAL 720 HOURS)
SELECT r.wallet, r.t AS returned_at, before AS last_active, count(*) FILTER (buy = 1 AND side.t < r.t) AS buys_before,
       CASE WHEN buys_before >= 500 THEN '超级鲸鱼' WHEN buys_before >= 100 THEN '大鲸鱼' WHEN buys_before >= 30 THEN '中型交易者' ELSE '散户' END AS whale_tier,
       count(*) FILTER (buy = 1 AND side.t >= r.t AND side.t < r.t + INTERVAL 168 HOURS) AS buys_7d,
       count(*) FILTER (buy = 0 AND side.t >= r.t AND side.t < r.t + INTERVAL 168 HOURS) AS sells_7d
FROM r JOIN side ON side.wallet = r.wallet GROUP BY r.wallet, r.t, before
