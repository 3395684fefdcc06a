-- Tokens distributed, sent on (capped per wallet) and kept, per campaign.
SELECT c.campaign_id,
       CAST(sum(p.received) AS DOUBLE) / pow(10, c.decimals) AS total_distributed,
       CAST(sum(p.sent_capped) AS DOUBLE) / pow(10, c.decimals) AS total_sold,
       CAST(sum(p.received - p.sent_capped) AS DOUBLE) / pow(10, c.decimals) AS total_not_sold,
       CAST(sum(p.sent_capped) AS DOUBLE) * 100 / NULLIF(CAST(sum(p.received) AS DOUBLE), 0) AS pct_sold,
       CAST(sum(p.received - p.sent_capped) AS DOUBLE) * 100 / NULLIF(CAST(sum(p.received) AS DOUBLE), 0) AS pct_not_sold
FROM camp c LEFT JOIN pos p ON p.campaign_id = c.campaign_id
GROUP BY c.campaign_id, c.decimals
