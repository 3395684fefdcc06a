-- Recipients and receipts per decade bucket of tokens received.
SELECT p.campaign_id,
       CAST(CASE WHEN p.received > 0 THEN length(CAST(p.received AS VARCHAR)) - 1 - c.decimals END AS INTEGER) AS bucket,
       count(*) AS wallets, CAST(sum(p.received) AS DECIMAL(38, 0)) AS received
FROM pos p JOIN camp c ON c.campaign_id = p.campaign_id
WHERE p.wallet IS NOT NULL
GROUP BY ALL
