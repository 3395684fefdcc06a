-- Where recipients sent the token during observation, by destination class.
, flows AS (
    SELECT c.campaign_id, t.from_address AS sender, t.raw_amount,
           CASE WHEN t.to_address = c.distributor THEN 'distributor'
                WHEN t.to_address = '0x0000000000000000000000000000000000000000' THEN 'burn'
                WHEN t.to_address IN (SELECT wallet FROM pos q WHERE q.campaign_id = c.campaign_id AND q.wallet IS NOT NULL) THEN 'recipient'
                WHEN t.to_address IS NULL THEN 'unknown'
                ELSE 'other' END AS destination
    FROM tt t JOIN camp c ON t.chain = c.chain AND t.token = c.token
    WHERE t.ts BETWEEN c.observe_start AND c.observe_end
      AND t.from_address IN (SELECT wallet FROM pos q WHERE q.campaign_id = c.campaign_id AND q.wallet IS NOT NULL)
)
SELECT campaign_id, destination, count(*) AS transfers, count(DISTINCT sender) AS senders,
       CAST(sum(raw_amount) AS DECIMAL(38, 0)) AS raw_sent
FROM flows GROUP BY ALL
