-- Hours holding claims, with claim count and amount.
SELECT campaign_id, date_trunc('hour', ts) AS hour, count(*) AS claims,
       CAST(sum(raw_amount) AS DECIMAL(38, 0)) AS raw_claimed
FROM claims GROUP BY ALL
