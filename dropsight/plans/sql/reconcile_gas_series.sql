-- Fees and mean gas price at the bid against the paid price, per campaign, day and metric.
, d AS (
    SELECT c.campaign_id, x.day AS tx_date,
           CAST(sum(CAST(x.gas_used AS DECIMAL(38, 0)) * x.gas_price) AS DOUBLE) / 1e18 AS l_fee,
           CAST(sum(CAST(x.gas_used AS DECIMAL(38, 0)) * x.effective_gas_price) AS DOUBLE) / 1e18 AS r_fee,
           CAST(sum(x.gas_price) AS DOUBLE) / NULLIF(count(x.gas_price), 0) / 1e9 AS l_avg,
           CAST(sum(x.effective_gas_price) AS DOUBLE) / NULLIF(count(x.effective_gas_price), 0) / 1e9 AS r_avg
    FROM tx x JOIN camp c ON x.chain = c.chain
    WHERE x.day BETWEEN c.gas_start AND c.gas_end GROUP BY ALL
),
u AS (
    SELECT campaign_id, tx_date, 'total_gas_cost_eth' AS metric, l_fee AS left_value, r_fee AS right_value FROM d
    UNION ALL
    SELECT campaign_id, tx_date, 'avg_gas_price_gwei', l_avg, r_avg FROM d
)
SELECT campaign_id, tx_date, metric, left_value, right_value, left_value - right_value AS diff,
       CASE WHEN left_value IS NULL AND right_value IS NULL THEN 'match'
            WHEN abs(left_value - right_value) <= 1e-9 * greatest(abs(left_value), abs(right_value)) THEN 'match'
            ELSE 'mismatch' END AS status
FROM u
