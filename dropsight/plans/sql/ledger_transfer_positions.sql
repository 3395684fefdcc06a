-- Direct cohort on the multichain ledger in exact scaled decimals (helper continued by other statements).
, recv AS (
    SELECT c.campaign_id, m.to_address AS wallet, sum(coalesce(m.amount_dec, 0)) AS received
    FROM mt m JOIN camp c ON m.chain = c.chain AND m.token = c.token AND m.from_address = c.distributor
    WHERE m.ts BETWEEN c.claim_start AND c.claim_end
      AND m.to_address IS NOT NULL AND m.to_address <> c.distributor
    GROUP BY ALL
),
outs AS (
    SELECT c.campaign_id, m.from_address AS wallet, sum(coalesce(m.amount_dec, 0)) AS sent
    FROM mt m JOIN camp c ON m.chain = c.chain AND m.token = c.token
    WHERE m.ts BETWEEN c.observe_start AND c.observe_end
    GROUP BY ALL
),
pos AS (
    SELECT r.campaign_id, r.wallet, r.received, coalesce(o.sent, 0) AS sent,
           least(coalesce(o.sent, 0), r.received) AS sent_capped,
           coalesce(o.sent, 0) >= r.received * CAST(c.sold_at AS DECIMAL(7, 6)) AS is_sold,
           coalesce(o.sent, 0) <= r.received * CAST(c.kept_at AS DECIMAL(7, 6)) AS is_kept
    FROM recv r JOIN camp c ON c.campaign_id = r.campaign_id
    LEFT JOIN outs o ON o.campaign_id = r.campaign_id AND o.wallet = r.wallet
)
