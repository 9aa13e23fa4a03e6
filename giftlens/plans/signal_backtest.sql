-- Median price move of collections over the week after each day, by the day's anomaly signal.
WITH s AS (SELECT DISTINCT tx_hash, block_time, collection_address AS c, nft_id, owner_address, prev_owner, price_nano, block_time::DATE AS day FROM nft_events
           WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections) AND block_time >= TIMESTAMP '2025-08-01'),
d AS (SELECT day, count(*) AS n, round(CAST(count(DISTINCT owner_address)::DOUBLE / count(*) AS DECIMAL(38, 12)), 3)::DOUBLE AS share FROM s GROUP BY 1),
w AS (SELECT *, avg(n) OVER (ORDER BY day ROWS 6 PRECEDING) AS m, stddev_samp(n) OVER (ORDER BY day ROWS 13 PRECEDING) AS sd FROM d),
signals AS (SELECT day, CASE WHEN sd > 0 AND (n - m) / sd > 2 THEN '📈 高活跃 — 关注跨市场机会'
                             WHEN sd > 0 AND (n - m) / sd < -2 THEN '📉 低活跃 — 可能地板价下跌'
                             WHEN share > 0.85 THEN '👥 散户主导 — 无明显庄家痕迹'
                             WHEN share < 0.40 THEN '🐋 鲸鱼主导 — 大户可能在出货'
                             ELSE '➡️ 正常' END AS signal_type FROM w WHERE day <= (SELECT max(day) FROM s) - 7),
before AS (SELECT g.day, c, quantile_disc(price_nano, 0.5) AS p FROM signals g JOIN s ON s.day BETWEEN g.day - 6 AND g.day WHERE price_nano > 0 GROUP BY 1, 2),
after AS (SELECT g.day, c, quantile_disc(price_nano, 0.5) AS p FROM signals g JOIN s ON s.day BETWEEN g.day + 1 AND g.day + 7 WHERE price_nano > 0 GROUP BY 1, 2),
moves AS (SELECT day, quantile_disc(after.p::DOUBLE / before.p::DOUBLE, 0.5) AS move FROM before JOIN after USING (day, c) GROUP BY 1)
SELECT signal_type, count(*) AS days, avg(move) AS mean_ratio, count(*) FILTER (move > 1) AS up_days, count(*) FILTER (move < 1) AS down_days
FROM moves JOIN signals USING (day) GROUP BY 1
