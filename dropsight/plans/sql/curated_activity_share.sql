-- Distributor transfers against all chain transactions, per campaign and day.
, a AS (
    SELECT c.campaign_id, t.day AS date, count(*) AS airdrop_tx_count
    FROM tt t JOIN camp c ON t.chain = c.chain AND t.token = c.token AND t.from_address = c.distributor
    WHERE t.day BETWEEN c.activity_start AND c.activity_end
    GROUP BY ALL
),
b AS (
    SELECT c.campaign_id, x.day AS date, count(*) AS total_tx_count
    FROM tx x JOIN camp c ON x.chain = c.chain
    WHERE x.day BETWEEN c.activity_start AND c.activity_end
    GROUP BY ALL
)
SELECT coalesce(a.campaign_id, b.campaign_id) AS campaign_id, coalesce(a.date, b.date) AS date,
       coalesce(a.airdrop_tx_count, 0) AS airdrop_tx_count, coalesce(b.total_tx_count, 0) AS total_tx_count,
       CAST(coalesce(a.airdrop_tx_count, 0) AS DOUBLE) * 100 / NULLIF(coalesce(b.total_tx_count, 0), 0) AS pct_airdrop_txs
FROM a FULL OUTER JOIN b ON a.campaign_id = b.campaign_id AND a.date = b.date
