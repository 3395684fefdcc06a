-- Daily means in and after each claim period against the weeks before, and other chains' over the same dates.
, per_day AS (
    SELECT chain, day, CAST(count(*) AS DOUBLE) AS n, CAST(count(DISTINCT from_address) AS DOUBLE) AS signers,
           coalesce(CAST(sum(CAST(gas_used AS DECIMAL(38, 0)) * effective_gas_price) AS DOUBLE), 0) / 1e18 AS fees
    FROM tx GROUP BY chain, day
),
metric AS (
    SELECT chain, day, 'transactions' AS metric, n AS value FROM per_day
    UNION ALL SELECT chain, day, 'signers', signers FROM per_day
    UNION ALL SELECT chain, day, 'fees', fees FROM per_day
),
phase AS (
    SELECT campaign_id, chain, 'before' AS phase, gas_start AS lo, CAST(claim_start AS DATE) - 1 AS hi FROM camp
    UNION ALL SELECT campaign_id, chain, 'claim', CAST(claim_start AS DATE), CAST(claim_end AS DATE) FROM camp
    UNION ALL SELECT campaign_id, chain, 'after', CAST(claim_end AS DATE) + 1, gas_end FROM camp
),
phase_metric AS (
    SELECT p.*, m.metric FROM phase p CROSS JOIN (VALUES ('transactions'), ('signers'), ('fees')) m(metric)
),
shared_days AS (
    SELECT p.campaign_id, p.phase, CAST(d.day AS DATE) AS day
    FROM phase p JOIN (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY)) AS day) d
      ON CAST(d.day AS DATE) BETWEEN p.lo AND p.hi
    WHERE NOT EXISTS (SELECT 1 FROM camp o WHERE o.chain <> p.chain
                      AND CAST(d.day AS DATE) BETWEEN CAST(o.claim_start AS DATE) AND CAST(o.claim_end AS DATE))
),
own AS (
    SELECT p.campaign_id, p.phase, p.metric,
           CASE WHEN p.hi >= p.lo THEN coalesce(sum(v.value), 0) / (p.hi - p.lo + 1) END AS mean
    FROM phase_metric p LEFT JOIN metric v ON v.chain = p.chain AND v.metric = p.metric AND v.day BETWEEN p.lo AND p.hi
    GROUP BY p.campaign_id, p.phase, p.metric, p.lo, p.hi
),
others AS (
    SELECT p.campaign_id, p.phase, p.metric, coalesce(sum(v.value), 0) / count(DISTINCT s.day) AS mean
    FROM phase_metric p JOIN shared_days s ON s.campaign_id = p.campaign_id AND s.phase = p.phase
    LEFT JOIN metric v ON v.chain <> p.chain AND v.metric = p.metric AND v.day = s.day
    GROUP BY p.campaign_id, p.phase, p.metric
)
SELECT a.campaign_id, a.metric, a.phase, b.mean AS before_mean, a.mean AS phase_mean,
       (a.mean / nullif(b.mean, 0) - 1) * 100 AS change_pct,
       (oa.mean / nullif(ob.mean, 0) - 1) * 100 AS other_change_pct,
       (a.mean / nullif(b.mean, 0) - 1) * 100 - (oa.mean / nullif(ob.mean, 0) - 1) * 100 AS effect_pct
FROM own a
JOIN own b ON b.campaign_id = a.campaign_id AND b.metric = a.metric AND b.phase = 'before'
LEFT JOIN others oa ON oa.campaign_id = a.campaign_id AND oa.metric = a.metric AND oa.phase = a.phase
LEFT JOIN others ob ON ob.campaign_id = a.campaign_id AND ob.metric = a.metric AND ob.phase = 'before'
WHERE a.phase <> 'before'
