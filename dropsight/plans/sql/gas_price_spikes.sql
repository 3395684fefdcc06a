-- Days whose mean paid gas price exceeds three times the median of the prior week.
, daily AS (
    SELECT chain, day AS tx_date, CAST(sum(effective_gas_price) AS DOUBLE) / count(effective_gas_price) / 1e9 AS mean_gwei
    FROM tx GROUP BY ALL HAVING count(effective_gas_price) > 0
),
judged AS (
    SELECT d.chain, d.tx_date, d.mean_gwei, median(p.mean_gwei) AS baseline_gwei, count(p.mean_gwei) AS n
    FROM daily d JOIN daily p ON p.chain = d.chain AND p.tx_date BETWEEN d.tx_date - 7 AND d.tx_date - 1
    GROUP BY ALL
)
SELECT chain, tx_date, mean_gwei, baseline_gwei, mean_gwei / baseline_gwei AS ratio
FROM judged WHERE n >= 3 AND mean_gwei > 3 * baseline_gwei
