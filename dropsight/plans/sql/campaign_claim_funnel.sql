-- Per campaign and claim day: first, repeat and NULL-receiver claims, claims in
-- relayed transactions and in transactions missing from the transaction table.
, fclass AS (
    SELECT campaign_id, chain, tx_hash,
           CASE WHEN NOT known THEN 'unknown' WHEN self_signed THEN 'self' ELSE 'other' END AS signed_by
    FROM signed
),
cl AS (
    SELECT c.campaign_id, t.chain, t.tx_hash, t.event_index, t.ts, t.to_address
    FROM tt t JOIN camp c ON t.chain = c.chain AND t.token = c.token AND t.from_address = c.distributor
    WHERE t.ts BETWEEN c.claim_start AND c.claim_end
),
ranked AS (
    SELECT *, CASE WHEN to_address IS NOT NULL THEN
                  row_number() OVER (PARTITION BY campaign_id, to_address ORDER BY ts, tx_hash, event_index)
              END AS nth
    FROM cl
),
daily AS (
    SELECT r.campaign_id, CAST(r.ts AS DATE) AS claim_date,
           count(DISTINCT r.tx_hash) AS claim_txs,
           count(*) AS claims,
           count(*) FILTER (WHERE r.nth = 1) AS first_claims,
           count(*) FILTER (WHERE r.nth > 1) AS repeat_claims,
           count(*) FILTER (WHERE r.to_address IS NULL) AS null_receiver_claims,
           count(*) FILTER (WHERE f.signed_by = 'other') AS relayed_claims,
           count(*) FILTER (WHERE f.signed_by = 'unknown') AS unknown_signer_claims
    FROM ranked r JOIN fclass f ON f.campaign_id = r.campaign_id AND f.chain = r.chain AND f.tx_hash = r.tx_hash
    GROUP BY ALL
)
SELECT *, sum(first_claims) OVER (PARTITION BY campaign_id ORDER BY claim_date) AS recipients_to_date
FROM daily
