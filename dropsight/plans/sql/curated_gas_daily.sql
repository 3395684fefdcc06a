-- Daily transactions, fees, mean gas price and signers at the effective_gas_price column.
SELECT c.campaign_id, x.day AS tx_date, count(*) AS tx_count,
       CAST(sum(CAST(x.gas_used AS DECIMAL(38, 0)) * x.effective_gas_price) AS DOUBLE) / 1e18 AS total_gas_cost_eth,
       CAST(sum(x.effective_gas_price) AS DOUBLE) / NULLIF(count(x.effective_gas_price), 0) / 1e9 AS avg_gas_price_gwei,
       count(DISTINCT x.from_address) AS unique_wallets
FROM tx x JOIN camp c ON x.chain = c.chain
WHERE x.day BETWEEN c.gas_start AND c.gas_end
GROUP BY ALL
