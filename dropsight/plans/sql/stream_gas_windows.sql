-- Ten-minute windows of transactions, fees paid and distinct signers per chain.
, w AS (
    SELECT chain, from_address, gas_used, effective_gas_price,
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(floor(epoch(ts) / 600) * 600 AS BIGINT)) AS window_start
    FROM tx
)
SELECT chain, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS tx_count,
       CAST(sum(CAST(gas_used AS DECIMAL(38, 0)) * effective_gas_price) AS DOUBLE) / 1e18 AS fee_eth,
       count(DISTINCT from_address) AS signers
FROM w GROUP BY chain, window_start
