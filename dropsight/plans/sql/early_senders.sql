-- Recipients who sent the token before their own first claim.
SELECT p.campaign_id, p.wallet, p.first_claim, min(t.ts) AS first_send, count(*) AS sends,
       CAST(sum(t.raw_amount) AS DECIMAL(38, 0)) AS sent_before_claim
FROM pos p JOIN camp c ON c.campaign_id = p.campaign_id
JOIN tt t ON t.chain = c.chain AND t.token = c.token AND t.from_address = p.wallet
         AND t.ts >= c.observe_start AND t.ts < p.first_claim
WHERE p.wallet IS NOT NULL
GROUP BY p.campaign_id, p.wallet, p.first_claim
HAVING sum(t.raw_amount) > 0
