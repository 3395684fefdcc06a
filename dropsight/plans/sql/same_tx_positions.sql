-- Same-transaction cohort positions from the leg ledger (helper continued by other statements).
, claim_sends AS (
    SELECT c.campaign_id, l.chain, l.tx_hash
    FROM lg l JOIN camp c ON l.chain = c.chain AND l.token = c.token AND l.wallet = c.distributor
    WHERE l.direction = 'send' AND l.ts BETWEEN c.claim_start AND c.claim_end
),
pairs AS (
    SELECT s.campaign_id, r.wallet, abs(r.amount_raw) AS size
    FROM claim_sends s JOIN lg r ON r.chain = s.chain AND r.tx_hash = s.tx_hash AND r.direction = 'receive'
),
recv AS (
    SELECT campaign_id, wallet, sum(size) AS received, count(*) AS pair_count FROM pairs GROUP BY ALL
),
outs AS (
    SELECT c.campaign_id, l.wallet, sum(abs(l.amount_raw)) AS sent
    FROM lg l JOIN camp c ON l.chain = c.chain AND l.token = c.token
    WHERE l.direction = 'send' AND l.ts BETWEEN c.observe_start AND c.observe_end AND l.wallet <> c.distributor
    GROUP BY ALL
),
pos AS (
    SELECT r.campaign_id, r.wallet, r.received, coalesce(o.sent, 0) AS sent,
           least(coalesce(o.sent, 0), r.received) AS sent_capped,
           CAST(coalesce(o.sent, 0) AS HUGEINT) * 1000000 >= CAST(r.received AS HUGEINT) * c.sold_micro AS is_sold,
           CAST(coalesce(o.sent, 0) AS HUGEINT) * 1000000 <= CAST(r.received AS HUGEINT) * c.kept_micro AS is_kept
    FROM recv r JOIN camp c ON c.campaign_id = r.campaign_id
    LEFT JOIN outs o ON o.campaign_id = r.campaign_id AND o.wallet = r.wallet
),
leg_camp AS (SELECT * FROM camp WHERE chain IN (SELECT DISTINCT chain FROM lg))
