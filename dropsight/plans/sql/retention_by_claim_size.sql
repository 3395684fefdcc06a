-- Sold and kept wallets, receipts and capped sends per decade bucket of tokens received.
SELECT p.campaign_id,
       CAST(CASE WHEN p.received > 0 THEN length(CAST(p.received AS VARCHAR)) - 1 - c.decimals END AS INTEGER) AS bucket,
       count(*) AS wallets,
       count(*) FILTER (WHERE p.is_sold) AS sold_wallets,
       count(*) FILTER (WHERE p.is_kept) AS kept_wallets,
       CAST(sum(p.received) AS DECIMAL(38, 0)) AS received,
       CAST(sum(p.sent_capped) AS DECIMAL(38, 0)) AS sent_capped,
       CAST(count(*) FILTER (WHERE p.is_sold) AS DOUBLE) * 100 / count(*) AS pct_sold,
       CAST(count(*) FILTER (WHERE p.is_kept) AS DOUBLE) * 100 / count(*) AS pct_kept
FROM pos p JOIN camp c ON c.campaign_id = p.campaign_id
WHERE p.wallet IS NOT NULL
GROUP BY ALL
