-- Top-N holder shares from current token ownership.
WITH ev AS (SELECT DISTINCT tx_hash, type, block_time, collection_address, nft_id, owner_address, prev_owner, price_nano FROM nft_events WHERE collection_address IN (SELECT col_address FROM gift_collections)),
last AS (SELECT collection_address, nft_id, max(block_time) AS t FROM ev GROUP BY 1, 2),
owners AS (
    SELECT (SELECT max(e.owner_address COLLATE "C") FROM ev e WHERE e.collection_address = l.collection_address
              AND e.nft_id = l.nft_id AND e.block_time = l.t) AS owner FROM last l
),
held AS (SELECT owner, count(*) AS tokens FROM owners WHERE owner IS NOT NULL GROUP BY 1),
ranked AS (SELECT tokens, row_number() OVER (ORDER BY tokens DESC) AS rn FROM held),
total AS (SELECT sum(tokens) AS t FROM held)
SELECT 'Top 10' AS segment, CAST(sum(tokens) AS BIGINT) AS holdings, count(*) AS wallet_count,
       round(CAST(100.0 * (sum(tokens)::DOUBLE / (SELECT t FROM total)) AS DECIMAL(38, 12)), 2)::DOUBLE AS pct_of_total FROM ranked WHERE rn <= 10
UNION ALL SELECT 'Top 50', CAST(sum(tokens) AS BIGINT), count(*), round(CAST(100.0 * (sum(tokens)::DOUBLE / (SELECT t FROM total)) AS DECIMAL(38, 12)), 2)::DOUBLE FROM ranked WHERE rn <= 50
UNION ALL SELECT 'Top 100', CAST(sum(tokens) AS BIGINT), count(*), round(CAST(100.0 * (sum(tokens)::DOUBLE / (SELECT t FROM total)) AS DECIMAL(38, 12)), 2)::DOUBLE FROM ranked WHERE rn <= 100
UNION ALL SELECT 'All Wallets', CAST(sum(tokens) AS BIGINT), count(*), 100.0::DOUBLE FROM held
