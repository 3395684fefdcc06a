-- The 20 largest claim recipients per campaign.
, ranked AS (
    SELECT campaign_id, wallet, received, sent,
           row_number() OVER (PARTITION BY campaign_id ORDER BY received DESC, wallet) AS rank,
           sum(received) OVER (PARTITION BY campaign_id) AS total
    FROM pos WHERE wallet IS NOT NULL
)
SELECT campaign_id, CAST(rank AS INTEGER) AS rank, wallet, received, sent,
       CAST(received AS DOUBLE) * 100 / NULLIF(CAST(total AS DOUBLE), 0) AS share_pct
FROM ranked WHERE rank <= 20
