-- Sold and kept wallets of the same-transaction cohort on every campaign chain,
-- from send and receive legs derived from the clean curated transfers.
, dl AS (
    SELECT chain, tx_hash, ts, token, from_address AS wallet, 'send' AS direction, -raw_amount AS amount_raw FROM tt
    UNION ALL
    SELECT chain, tx_hash, ts, token, to_address AS wallet, 'receive' AS direction, raw_amount AS amount_raw FROM tt
),
claim_sends AS (
    SELECT c.campaign_id, l.chain, l.tx_hash
    FROM dl l JOIN camp c ON l.chain = c.chain AND l.token = c.token AND l.wallet = c.distributor
    WHERE l.direction = 'send' AND l.ts BETWEEN c.claim_start AND c.claim_end
),
recv AS (
    SELECT s.campaign_id, r.wallet, sum(abs(r.amount_raw)) AS received
    FROM claim_sends s JOIN dl r ON r.chain = s.chain AND r.tx_hash = s.tx_hash AND r.direction = 'receive'
    WHERE r.wallet IS NOT NULL
    GROUP BY ALL
),
outs AS (
    SELECT c.campaign_id, l.wallet, sum(abs(l.amount_raw)) AS sent
    FROM dl l JOIN camp c ON l.chain = c.chain AND l.token = c.token
    WHERE l.direction = 'send' AND l.ts BETWEEN c.observe_start AND c.observe_end AND l.wallet <> c.distributor
    GROUP BY ALL
),
pos AS (
    SELECT r.campaign_id, r.wallet,
           CAST(coalesce(o.sent, 0) AS HUGEINT) * 1000000 >= CAST(r.received AS HUGEINT) * c.sold_micro AS is_sold,
           CAST(coalesce(o.sent, 0) AS HUGEINT) * 1000000 <= CAST(r.received AS HUGEINT) * c.kept_micro AS is_kept
    FROM recv r JOIN camp c ON c.campaign_id = r.campaign_id
    LEFT JOIN outs o ON o.campaign_id = r.campaign_id AND o.wallet = r.wallet
)
SELECT c.campaign_id,
       count(*) FILTER (WHERE p.is_sold) AS sold_wallets,
       count(*) FILTER (WHERE p.is_kept) AS kept_wallets,
       count(p.wallet) AS total_wallets,
       CAST(count(*) FILTER (WHERE p.is_sold) AS DOUBLE) * 100 / NULLIF(count(p.wallet), 0) AS pct_sold,
       CAST(count(*) FILTER (WHERE p.is_kept) AS DOUBLE) * 100 / NULLIF(count(p.wallet), 0) AS pct_kept
FROM (SELECT DISTINCT campaign_id FROM camp) c LEFT JOIN pos p ON p.campaign_id = c.campaign_id
GROUP BY c.campaign_id
