-- Older marketplace view: per message the first curated label in priority order, one trade row per message.
WITH trades AS (
    SELECT DISTINCT tx_hash, block_time, collection_address, owner_address AS buyer, prev_owner AS seller
    FROM nft_events
    WHERE type = 'sale' AND collection_address IN (SELECT col_address FROM gift_collections)
      AND block_time >= TIMESTAMP '2025-08-01 00:00:00'
),
msgs AS (
    SELECT DISTINCT msg_hash, tx_hash, source, destination FROM messages
    WHERE created_at >= TIMESTAMP '2025-08-01 00:00:00' AND tx_hash IN (SELECT tx_hash FROM trades)
),
ns AS (SELECT DISTINCT address, namespace FROM address_labels WHERE label_type = 'marketplace'),
labelled AS (
    SELECT m.tx_hash, m.msg_hash,
        CASE
            WHEN EXISTS (SELECT 1 FROM ns WHERE ns.namespace = 'bazaar' AND ns.address IN (m.source, m.destination)) THEN 'Bazaar'
            WHEN EXISTS (SELECT 1 FROM ns WHERE ns.namespace = 'quay' AND ns.address IN (m.source, m.destination)) THEN 'Quay'
            WHEN EXISTS (SELECT 1 FROM ns WHERE ns.namespace = 'atrium' AND ns.address IN (m.source, m.destination)) THEN 'Atrium'
            WHEN EXISTS (SELECT 1 FROM ns WHERE ns.namespace = 'relay' AND ns.address IN (m.source, m.destination)) THEN 'Relay'
            WHEN EXISTS (SELECT 1 FROM ns WHERE ns.namespace = 'harbor' AND ns.address IN (m.source, m.destination)) THEN 'Harbor'
            WHEN EXISTS (SELECT 1 FROM ns WHERE ns.namespace = 'lantern' AND ns.address IN (m.source, m.destination)) THEN 'Lantern'
            ELSE 'Other/Unknown'
        END AS marketplace
    FROM msgs m
),
pairs AS (
    SELECT t.*, coalesce(l.marketplace, 'Other/Unknown') AS marketplace
    FROM trades t LEFT JOIN labelled l ON t.tx_hash = l.tx_hash
)
SELECT CAST(date_trunc('week', block_time) AS DATE) AS week, marketplace, count(*) AS trade_count,
       count(DISTINCT collection_address) AS active_collections, count(DISTINCT buyer) AS unique_buyers
FROM pairs GROUP BY 1, 2
