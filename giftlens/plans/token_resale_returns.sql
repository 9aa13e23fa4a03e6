-- Each in-scope sale of a token that has an earlier sale, paired with the latest earlier sale of that token.
WITH sales AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)),
ordered AS (
    SELECT *,
           lag(tx_hash) OVER w AS p_tx, lag(block_time) OVER w AS p_time, lag(price_nano) OVER w AS p_price,
           lag(owner_address) OVER w AS p_buyer, row_number() OVER w AS rn
    FROM sales
    WINDOW w AS (PARTITION BY nft_id ORDER BY block_time NULLS FIRST, tx_hash NULLS FIRST, owner_address NULLS FIRST, prev_owner NULLS FIRST, price_nano NULLS FIRST)
)
SELECT collection_address, nft_id, tx_hash, block_time AS sale_time, prev_owner AS seller, owner_address AS buyer,
       price_nano / 1e9 AS price_coin, p_tx AS prev_tx_hash, p_time AS prev_sale_time, p_price / 1e9 AS prev_price_coin,
       round(CAST(epoch_us(block_time) - epoch_us(p_time) AS DOUBLE) / 3.6e9, 4) AS hold_hours,
       round(CAST(100.0 * ((price_nano - p_price)::DOUBLE / nullif(p_price::DOUBLE, 0)) AS DECIMAL(38, 12)), 2)::DOUBLE AS price_change_pct,
       prev_owner IS NOT DISTINCT FROM p_buyer AS seller_is_prev_buyer
FROM ordered WHERE rn > 1
