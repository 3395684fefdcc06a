-- Tokens received by the same-transaction cohort and the capped part sent on.
SELECT c.campaign_id,
       CAST(sum(p.sent_capped) AS DOUBLE) / pow(10, c.decimals) AS total_sent,
       CAST(sum(p.received) AS DOUBLE) / pow(10, c.decimals) AS total_received,
       CAST(sum(p.sent_capped) AS DOUBLE) * 100 / NULLIF(CAST(sum(p.received) AS DOUBLE), 0) AS pct_sold,
       CAST(sum(p.received - p.sent_capped) AS DOUBLE) * 100 / NULLIF(CAST(sum(p.received) AS DOUBLE), 0) AS pct_kept,
       count(p.wallet) AS num_recipients
FROM leg_camp c LEFT JOIN pos p ON p.campaign_id = c.campaign_id
GROUP BY c.campaign_id, c.decimals
