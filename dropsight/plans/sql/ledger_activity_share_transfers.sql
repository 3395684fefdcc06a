-- Distributor transfers against all transfers of the chain in the multichain ledger.
, a AS (
    SELECT c.campaign_id, m.day AS date, count(*) AS airdrop_tx_count
    FROM mt m JOIN camp c ON m.chain = c.chain AND m.token = c.token AND m.from_address = c.distributor
    WHERE m.ts BETWEEN CAST(c.activity_start AS TIMESTAMP) AND CAST(c.activity_end AS TIMESTAMP)
    GROUP BY ALL
),
b AS (
    SELECT c.campaign_id, m.day AS date, count(*) AS total_tx_count
    FROM mt m JOIN camp c ON m.chain = c.chain
    WHERE m.ts BETWEEN CAST(c.activity_start AS TIMESTAMP) AND CAST(c.activity_end AS TIMESTAMP)
    GROUP BY ALL
)
SELECT coalesce(a.campaign_id, b.campaign_id) AS campaign_id, coalesce(a.date, b.date) AS date,
       coalesce(a.airdrop_tx_count, 0) AS airdrop_tx_count, coalesce(b.total_tx_count, 0) AS total_tx_count,
       CAST(coalesce(a.airdrop_tx_count, 0) AS DOUBLE) * 100 / NULLIF(coalesce(b.total_tx_count, 0), 0) AS pct_airdrop_txs
FROM a FULL OUTER JOIN b ON a.campaign_id = b.campaign_id AND a.date = b.date
