-- Sold and kept wallets of the same-transaction cohort, per leg-ledger campaign.
SELECT c.campaign_id,
       count(*) FILTER (WHERE p.is_sold) AS sold_wallets,
       count(*) FILTER (WHERE p.is_kept) AS kept_wallets,
       count(p.wallet) AS total_wallets,
       CAST(count(*) FILTER (WHERE p.is_sold) AS DOUBLE) * 100 / NULLIF(count(p.wallet), 0) AS pct_sold,
       CAST(count(*) FILTER (WHERE p.is_kept) AS DOUBLE) * 100 / NULLIF(count(p.wallet), 0) AS pct_kept
FROM leg_camp c LEFT JOIN pos p ON p.campaign_id = c.campaign_id
GROUP BY c.campaign_id
