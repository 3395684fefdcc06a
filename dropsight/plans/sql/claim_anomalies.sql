-- Distributor sends within a week of the claim period that a clean analysis should question.
, near AS (
    SELECT c.campaign_id, t.tx_hash, t.event_index, t.ts AS block_timestamp, t.to_address, t.raw_amount,
           c.distributor, c.claim_start, c.claim_end
    FROM tt t JOIN camp c ON t.chain = c.chain AND t.token = c.token AND t.from_address = c.distributor
    WHERE t.ts BETWEEN c.claim_start - INTERVAL 7 DAY AND c.claim_end + INTERVAL 7 DAY
)
SELECT campaign_id, tx_hash, event_index, block_timestamp, to_address, raw_amount, 'zero_amount' AS issue FROM near WHERE raw_amount = 0
UNION ALL
SELECT campaign_id, tx_hash, event_index, block_timestamp, to_address, raw_amount, 'self_transfer' FROM near WHERE to_address = distributor
UNION ALL
SELECT campaign_id, tx_hash, event_index, block_timestamp, to_address, raw_amount, 'null_recipient' FROM near WHERE to_address IS NULL
UNION ALL
SELECT campaign_id, tx_hash, event_index, block_timestamp, to_address, raw_amount, 'outside_window' FROM near
WHERE NOT (block_timestamp BETWEEN claim_start AND claim_end)
