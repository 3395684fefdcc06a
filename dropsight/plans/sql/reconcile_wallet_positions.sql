-- Received and sent per recipient according to each provider.
, lp AS (
    SELECT p.campaign_id, p.wallet, CAST(p.received AS DOUBLE) / pow(10, c.decimals) AS received,
           CAST(p.sent AS DOUBLE) / pow(10, c.decimals) AS sent
    FROM pos p JOIN camp c ON c.campaign_id = p.campaign_id WHERE p.wallet IS NOT NULL
),
rr AS (
    SELECT c.campaign_id, m.to_address AS wallet, sum(coalesce(m.amount_dec, 0)) AS received
    FROM mt m JOIN camp c ON m.chain = c.chain AND m.token = c.token AND m.from_address = c.distributor
    WHERE m.ts BETWEEN c.claim_start AND c.claim_end AND m.to_address IS NOT NULL GROUP BY ALL
),
rs AS (
    SELECT c.campaign_id, m.from_address AS wallet, sum(coalesce(m.amount_dec, 0)) AS sent
    FROM mt m JOIN camp c ON m.chain = c.chain AND m.token = c.token
    WHERE m.ts BETWEEN c.observe_start AND c.observe_end GROUP BY ALL
),
rp AS (
    SELECT rr.campaign_id, rr.wallet, CAST(rr.received AS DOUBLE) AS received, CAST(coalesce(rs.sent, 0) AS DOUBLE) AS sent
    FROM rr LEFT JOIN rs ON rs.campaign_id = rr.campaign_id AND rs.wallet = rr.wallet
),
j AS (
    SELECT coalesce(lp.campaign_id, rp.campaign_id) AS campaign_id, coalesce(lp.wallet, rp.wallet) AS wallet,
           lp.wallet IS NOT NULL AS in_l, rp.wallet IS NOT NULL AS in_r,
           lp.received AS l_received, rp.received AS r_received, lp.sent AS l_sent, rp.sent AS r_sent
    FROM lp FULL OUTER JOIN rp ON lp.campaign_id = rp.campaign_id AND lp.wallet = rp.wallet
),
u AS (
    SELECT campaign_id, wallet, in_l, in_r, 'received' AS metric, l_received AS left_value, r_received AS right_value FROM j
    UNION ALL
    SELECT campaign_id, wallet, in_l, in_r, 'sent', l_sent, r_sent FROM j
)
SELECT campaign_id, wallet, metric, left_value, right_value, left_value - right_value AS diff,
       CASE WHEN NOT in_l THEN 'right_only' WHEN NOT in_r THEN 'left_only'
            WHEN abs(left_value - right_value) <= 1e-9 * greatest(abs(left_value), abs(right_value)) THEN 'match'
            ELSE 'mismatch' END AS status
FROM u
