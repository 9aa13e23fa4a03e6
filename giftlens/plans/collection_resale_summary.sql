-- Per collection and week of resale: resales, quick flips (held under 24 h), exact lower-median hold hours and price change, share of priced resales sold at a gain.
WITH sales AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)),
ordered AS (
    SELECT *, lag(block_time) OVER w AS p_time, lag(price_nano) OVER w AS p_price, row_number() OVER w AS rn
    FROM sales
    WINDOW w AS (PARTITION BY nft_id ORDER BY block_time NULLS FIRST, tx_hash NULLS FIRST, owner_address NULLS FIRST, prev_owner NULLS FIRST, price_nano NULLS FIRST)
),
resales AS (
    SELECT collection_address, CAST(date_trunc('week', block_time) AS DATE) AS week,
           round(CAST(epoch_us(block_time) - epoch_us(p_time) AS DOUBLE) / 3.6e9, 4) AS hold_hours,
           round(CAST(100.0 * ((price_nano - p_price)::DOUBLE / nullif(p_price::DOUBLE, 0)) AS DECIMAL(38, 12)), 2)::DOUBLE AS chg
    FROM ordered WHERE rn > 1
)
SELECT collection_address, week, count(*) AS resales,
       count(*) FILTER (WHERE hold_hours < 24) AS quick_flips,
       quantile_disc(hold_hours, 0.5) AS median_hold_hours,
       count(chg) AS priced_resales,
       quantile_disc(chg, 0.5) AS median_price_change_pct,
       round(CAST(100.0 * (count(*) FILTER (WHERE chg > 0))::DOUBLE / nullif(count(chg), 0) AS DECIMAL(38, 12)), 2)::DOUBLE AS gain_share_pct
FROM resales GROUP BY 1, 2
