-- Claim transactions per campaign with their signer (helper continued by other statements).
, ctx AS (
    SELECT cl.campaign_id, c.chain, t.tx_hash, count(*) AS claims, count(DISTINCT t.to_address) AS recipients,
           min(t.ts) AS block_timestamp
    FROM tt t JOIN camp c ON t.chain = c.chain AND t.token = c.token AND t.from_address = c.distributor
    JOIN (SELECT DISTINCT campaign_id FROM camp) cl ON cl.campaign_id = c.campaign_id
    WHERE t.ts BETWEEN c.claim_start AND c.claim_end
    GROUP BY ALL
),
signed AS (
    SELECT k.*, x.from_address AS signer, x.tx_hash IS NOT NULL AS known,
           EXISTS (SELECT 1 FROM tt t2 JOIN camp c2 ON c2.campaign_id = k.campaign_id
                    WHERE t2.chain = k.chain AND t2.tx_hash = k.tx_hash AND t2.token = c2.token
                      AND t2.from_address = c2.distributor AND t2.ts BETWEEN c2.claim_start AND c2.claim_end
                      AND t2.to_address = x.from_address) AS self_signed
    FROM ctx k LEFT JOIN tx x ON x.chain = k.chain AND x.tx_hash = k.tx_hash
)
