-- Per campaign check row: recipients, claims, tokens and claim span.
SELECT c.campaign_id,
       count(p.wallet) AS num_recipients,
       coalesce(sum(p.claim_count), 0) AS claim_count,
       CAST(sum(p.received) AS DOUBLE) / pow(10, c.decimals) AS total_received,
       CAST(sum(p.sent_capped) AS DOUBLE) / pow(10, c.decimals) AS total_sent,
       min(p.first_claim) AS first_claim,
       max(p.last_claim) AS last_claim
FROM camp c LEFT JOIN pos p ON p.campaign_id = c.campaign_id
GROUP BY c.campaign_id, c.decimals
