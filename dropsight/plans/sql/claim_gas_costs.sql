-- Fees of claim transactions against all other transactions, per campaign and claim day.
, j AS (
    SELECT k.campaign_id, k.chain, CAST(k.block_timestamp AS DATE) AS tx_date, x.tx_hash IS NOT NULL AS present,
           CAST(x.gas_used AS DECIMAL(38, 0)) * x.effective_gas_price AS fee
    FROM ctx k LEFT JOIN tx x ON x.chain = k.chain AND x.tx_hash = k.tx_hash
),
cs AS (
    SELECT campaign_id, chain, tx_date, count(*) FILTER (WHERE present) AS claim_txs,
           count(*) FILTER (WHERE NOT present) AS missing_txs, coalesce(sum(fee), 0) AS claim_fee
    FROM j GROUP BY ALL
),
other AS (
    SELECT s.campaign_id, s.tx_date, count(x.tx_hash) AS other_txs,
           coalesce(sum(CAST(x.gas_used AS DECIMAL(38, 0)) * x.effective_gas_price), 0) AS other_fee
    FROM cs s LEFT JOIN tx x ON x.chain = s.chain AND x.day = s.tx_date
        AND x.tx_hash NOT IN (SELECT tx_hash FROM ctx WHERE ctx.campaign_id = s.campaign_id AND ctx.chain = s.chain)
    GROUP BY ALL
)
SELECT s.campaign_id, s.tx_date, s.claim_txs, s.missing_txs, CAST(s.claim_fee AS DOUBLE) / 1e18 AS claim_fee_eth,
       o.other_txs, CAST(o.other_fee AS DOUBLE) / 1e18 AS other_fee_eth
FROM cs s JOIN other o ON o.campaign_id = s.campaign_id AND o.tx_date = s.tx_date
