-- Weekly index chained from the weighted geometric mean of the collections' median price changes.
WITH RECURSIVE s AS (SELECT DISTINCT tx_hash, block_time, collection_address AS c, nft_id, owner_address, prev_owner, price_nano FROM nft_events
           WHERE type = 'sale' AND price_nano > 0 AND collection_address IN (SELECT col_address FROM gift_collections)),
m AS (SELECT c, date_trunc('week', block_time)::DATE AS week, quantile_disc(price_nano, 0.5) AS median, count(*) AS n FROM s GROUP BY 1, 2),
change AS (SELECT a.week, count(*) AS linked, exp(sum((a.n + b.n) * ln(a.median / b.median)) / sum(a.n + b.n)) AS ratio
           FROM m a JOIN m b ON a.c = b.c AND a.week = b.week + 7 GROUP BY 1),
chain AS (
    SELECT min(week) AS week, 100.0::DOUBLE AS level FROM m HAVING min(week) IS NOT NULL
    UNION ALL
    SELECT chain.week + 7, level * coalesce((SELECT ratio FROM change WHERE change.week = chain.week + 7), 1) FROM chain WHERE week < (SELECT max(week) FROM m))
SELECT chain.week, coalesce((SELECT sum(n) FROM m WHERE m.week = chain.week), 0)::BIGINT AS sales, coalesce(linked, 0) AS linked, ratio AS change_ratio, level AS index_level
FROM chain LEFT JOIN change USING (week)
