-- Sales of a token from one wallet to another that come back, or came from there, within seven days.
WITH s AS (SELECT DISTINCT tx_hash, block_time, collection_address, nft_id, prev_owner AS seller, owner_address AS buyer, price_nano FROM nft_events
           WHERE type = 'sale' AND prev_owner <> owner_address AND collection_address IN (SELECT col_address FROM gift_collections)),
marked AS (
    SELECT s.*,
           EXISTS (SELECT 1 FROM s b WHERE b.collection_address = s.collection_address AND b.nft_id = s.nft_id AND b.seller = s.buyer AND b.buyer = s.seller
                   AND b.block_time > s.block_time AND b.block_time <= s.block_time + INTERVAL 168 HOURS) AS opens,
           EXISTS (SELECT 1 FROM s b WHERE b.collection_address = s.collection_address AND b.nft_id = s.nft_id AND b.seller = s.buyer AND b.buyer = s.seller
                   AND b.block_time < s.block_time AND b.block_time >= s.block_time - INTERVAL 168 HOURS) AS closes
    FROM s)
SELECT * FROM marked WHERE opens OR closes
