-- Hours from each recipient's first claim to its first send of the token.
SELECT p.campaign_id, p.wallet, p.first_claim, min(t.ts) AS first_send,
       (epoch_us(min(t.ts)) - epoch_us(p.first_claim)) / 3.6e9 AS hours_to_first_send
FROM pos p
JOIN camp c ON c.campaign_id = p.campaign_id
LEFT JOIN tt t ON t.chain = c.chain AND t.token = c.token AND t.from_address = p.wallet
             AND t.ts >= p.first_claim AND t.ts <= c.observe_end
WHERE p.wallet IS NOT NULL
GROUP BY p.campaign_id, p.wallet, p.first_claim
