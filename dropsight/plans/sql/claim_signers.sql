-- How claim transactions were signed, per campaign.
, classed AS (
    SELECT *, CASE WHEN NOT known THEN 'unknown' WHEN self_signed THEN 'self' ELSE 'other' END AS signed_by FROM signed
),
tops AS (
    SELECT campaign_id, signed_by, max(n) AS top_signer_txs
    FROM (SELECT campaign_id, signed_by, signer, count(*) AS n FROM classed WHERE signed_by <> 'unknown' GROUP BY ALL)
    GROUP BY ALL
)
SELECT k.campaign_id, k.signed_by, count(*) AS txs,
       count(DISTINCT CASE WHEN k.signed_by <> 'unknown' THEN k.signer END) AS signers,
       sum(k.claims) AS claims, coalesce(max(t.top_signer_txs), 0) AS top_signer_txs
FROM classed k LEFT JOIN tops t ON t.campaign_id = k.campaign_id AND t.signed_by = k.signed_by
GROUP BY k.campaign_id, k.signed_by
