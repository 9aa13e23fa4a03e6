-- Per marketplace label: known addresses, code hashes, placeholder rows, shared and unused addresses.
WITH known AS (SELECT DISTINCT label, address FROM marketplace_addresses WHERE address IS NOT NULL),
used AS (
    SELECT DISTINCT k.address FROM known k
    WHERE EXISTS (SELECT 1 FROM messages m WHERE m.source = k.address OR m.destination = k.address)
)
SELECT l.label,
       (SELECT count(*) FROM known k WHERE k.label = l.label) AS addresses,
       (SELECT count(DISTINCT lower(code_hash)) FROM marketplace_addresses a WHERE a.label = l.label) AS code_hashes,
       EXISTS (SELECT 1 FROM marketplace_addresses a WHERE a.label = l.label AND a.address IS NULL AND a.code_hash IS NULL) AS placeholder,
       (SELECT count(*) FROM known k WHERE k.label = l.label
          AND EXISTS (SELECT 1 FROM known o WHERE o.address = k.address AND o.label <> k.label)) AS shared_addresses,
       (SELECT count(*) FROM known k WHERE k.label = l.label AND k.address NOT IN (SELECT address FROM used)) AS unused_addresses
FROM (SELECT DISTINCT label FROM marketplace_addresses) l
