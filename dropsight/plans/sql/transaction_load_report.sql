-- Load quality of the curated transaction file per chain and block day.
, r AS (SELECT *, CAST(timezone('UTC', block_timestamp) AS DATE) AS block_date FROM chain_transactions),
med AS (SELECT chain, block_date, median(CAST(effective_gas_price AS DOUBLE)) AS m FROM r
        WHERE effective_gas_price IS NOT NULL GROUP BY ALL),
h AS (SELECT chain, block_date, count(*) AS transactions, count(*) FILTER (WHERE n >= 2) AS reloaded
      FROM (SELECT chain, block_date, lower(tx_hash), count(*) AS n FROM r GROUP BY ALL) GROUP BY ALL)
SELECT r.chain, r.block_date, count(*) AS rows, any_value(h.transactions) AS transactions,
       any_value(h.reloaded) AS reloaded,
       count(*) FILTER (WHERE r.effective_gas_price IS NULL) AS null_effective_price,
       count(*) FILTER (WHERE r.effective_gas_price > r.gas_price) AS price_above_bid,
       count(*) FILTER (WHERE r.status = 'FAIL') AS failed,
       count(*) FILTER (WHERE CAST(r.effective_gas_price AS DOUBLE) > 100 * med.m) AS extreme_price
FROM r LEFT JOIN med ON med.chain = r.chain AND med.block_date = r.block_date
JOIN h ON h.chain = r.chain AND h.block_date = r.block_date
GROUP BY r.chain, r.block_date
