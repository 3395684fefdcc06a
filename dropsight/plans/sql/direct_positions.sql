-- Direct-cohort positions in base units (helper continued by other statements).
, claims AS (
    SELECT c.campaign_id, t.to_address AS wallet, t.raw_amount, t.ts
    FROM tt t JOIN camp c ON t.chain = c.chain AND t.token = c.token AND t.from_address = c.distributor
    WHERE t.ts BETWEEN c.claim_start AND c.claim_end
),
recv AS (
    SELECT campaign_id, wallet, sum(raw_amount) AS received, count(*) AS claim_count,
           min(ts) AS first_claim, max(ts) AS last_claim
    FROM claims GROUP BY campaign_id, wallet
),
sends AS (
    SELECT c.campaign_id, t.from_address AS wallet, sum(t.raw_amount) AS sent, count(*) AS send_count
    FROM tt t JOIN camp c ON t.chain = c.chain AND t.token = c.token
    WHERE t.ts BETWEEN c.observe_start AND c.observe_end
    GROUP BY c.campaign_id, t.from_address
),
pos AS (
    SELECT r.campaign_id, r.wallet, r.received, r.claim_count, r.first_claim, r.last_claim,
           coalesce(s.sent, 0) AS sent, coalesce(s.send_count, 0) AS send_count,
           least(coalesce(s.sent, 0), r.received) AS sent_capped,
           CAST(coalesce(s.sent, 0) AS HUGEINT) * 1000000 >= CAST(r.received AS HUGEINT) * c.sold_micro AS is_sold,
           CAST(coalesce(s.sent, 0) AS HUGEINT) * 1000000 <= CAST(r.received AS HUGEINT) * c.kept_micro AS is_kept
    FROM recv r
    JOIN camp c ON c.campaign_id = r.campaign_id
    LEFT JOIN sends s ON s.campaign_id = r.campaign_id AND s.wallet = r.wallet
)
