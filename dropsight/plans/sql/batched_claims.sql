-- Claim transactions with several claim sends or other transfers.
, q AS (
    SELECT s.campaign_id, s.tx_hash, s.block_timestamp, s.claims AS claim_transfers, s.recipients,
           (SELECT count(*) FROM tt a WHERE a.chain = s.chain AND a.tx_hash = s.tx_hash) - s.claims AS other_transfers,
           s.signer, CASE WHEN s.signer IS NOT NULL THEN s.self_signed END AS signer_is_recipient
    FROM signed s
)
SELECT * FROM q WHERE claim_transfers > 1 OR other_transfers > 0
