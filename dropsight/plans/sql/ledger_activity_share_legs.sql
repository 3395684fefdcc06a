-- Distributor send legs against all legs of the chain, window ending at midnight.
, a AS (
    SELECT c.campaign_id, l.day AS date, count(*) AS airdrop_tx_count
    FROM lg l JOIN camp c ON l.chain = c.chain AND l.token = c.token AND l.wallet = c.distributor
    WHERE l.direction = 'send'
      AND l.ts BETWEEN CAST(c.activity_start AS TIMESTAMP) AND CAST(c.activity_end AS TIMESTAMP)
    GROUP BY ALL
),
b AS (
    SELECT c.campaign_id, l.day AS date, count(*) AS total_tx_count
    FROM lg l JOIN camp c ON l.chain = c.chain
    WHERE l.ts BETWEEN CAST(c.activity_start AS TIMESTAMP) AND CAST(c.activity_end AS TIMESTAMP)
    GROUP BY ALL
)
SELECT coalesce(a.campaign_id, b.campaign_id) AS campaign_id, coalesce(a.date, b.date) AS date,
       coalesce(a.airdrop_tx_count, 0) AS airdrop_tx_count, coalesce(b.total_tx_count, 0) AS total_tx_count,
       CAST(coalesce(a.airdrop_tx_count, 0) AS DOUBLE) * 100 / NULLIF(coalesce(b.total_tx_count, 0), 0) AS pct_airdrop_txs
FROM a FULL OUTER JOIN b ON a.campaign_id = b.campaign_id AND a.date = b.date
