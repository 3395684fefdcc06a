-- Claims, recipients and amount per claim-period hour, with cumulative recipients.
, hours AS (
    SELECT campaign_id,
           unnest(generate_series(date_trunc('hour', claim_start), date_trunc('hour', claim_end), INTERVAL 1 HOUR)) AS hour
    FROM camp
)
SELECT h.campaign_id, h.hour,
       count(cl.ts) AS claims,
       count(DISTINCT cl.wallet) AS recipients,
       CAST(coalesce(sum(cl.raw_amount), 0) AS DECIMAL(38, 0)) AS raw_claimed,
       (SELECT count(DISTINCT c2.wallet) FROM claims c2
         WHERE c2.campaign_id = h.campaign_id AND c2.ts < h.hour + INTERVAL 1 HOUR) AS cumulative_recipients
FROM hours h
LEFT JOIN claims cl ON cl.campaign_id = h.campaign_id AND date_trunc('hour', cl.ts) = h.hour
GROUP BY h.campaign_id, h.hour
