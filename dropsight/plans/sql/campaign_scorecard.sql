-- Wallet and token measures of every campaign, NULL receivers left out.
, q AS (
    SELECT c.campaign_id,
           count(*) FILTER (WHERE p.is_sold) AS sold_wallets,
           count(*) FILTER (WHERE p.is_kept) AS kept_wallets,
           count(p.wallet) AS total_wallets,
           CAST(sum(p.received) AS DOUBLE) / pow(10, c.decimals) AS total_received,
           CAST(sum(p.sent_capped) AS DOUBLE) / pow(10, c.decimals) AS total_sent,
           CAST(sum(p.sent_capped) AS DOUBLE) * 100 / NULLIF(CAST(sum(p.received) AS DOUBLE), 0) AS pct_tokens_sold
    FROM camp c LEFT JOIN (SELECT * FROM pos WHERE wallet IS NOT NULL) p ON p.campaign_id = c.campaign_id
    GROUP BY c.campaign_id, c.decimals
)
SELECT campaign_id, sold_wallets, kept_wallets, total_wallets,
       CAST(sold_wallets AS DOUBLE) * 100 / NULLIF(total_wallets, 0) AS pct_wallets_sold,
       CAST(kept_wallets AS DOUBLE) * 100 / NULLIF(total_wallets, 0) AS pct_wallets_kept,
       total_received, total_sent, pct_tokens_sold, 100 - pct_tokens_sold AS pct_tokens_kept
FROM q
