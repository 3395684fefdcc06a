-- Sold and kept wallet counts of the direct cohort, per campaign.
SELECT c.campaign_id,
       count(*) FILTER (WHERE p.wallet IS NOT NULL AND p.is_sold) AS sold_wallets,
       count(*) FILTER (WHERE p.wallet IS NOT NULL AND p.is_kept) AS kept_wallets,
       count(p.wallet) AS total_wallets,
       CAST(count(*) FILTER (WHERE p.wallet IS NOT NULL AND p.is_sold) AS DOUBLE) * 100 / NULLIF(count(p.wallet), 0) AS pct_sold,
       CAST(count(*) FILTER (WHERE p.wallet IS NOT NULL AND p.is_kept) AS DOUBLE) * 100 / NULLIF(count(p.wallet), 0) AS pct_kept
FROM camp c LEFT JOIN pos p ON p.campaign_id = c.campaign_id
GROUP BY c.campaign_id
