-- Load quality of the curated transfer file per chain and block day.
, r AS (SELECT *, CAST(timezone('UTC', block_timestamp) AS DATE) AS block_date FROM token_transfers)
SELECT chain, block_date, count(*) AS rows,
       count(DISTINCT (lower(tx_hash), event_index)) AS transfers,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM r r2 WHERE r2.chain = r.chain AND r2.block_date = r.block_date)) AS repeat_rows,
       (SELECT count(*) FROM (SELECT lower(tx_hash), event_index FROM r r3
                              WHERE r3.chain = r.chain AND r3.block_date = r.block_date
                              GROUP BY ALL HAVING count(DISTINCT inserted_timestamp) >= 2)) AS reloaded_transfers,
       count(*) FILTER (WHERE epoch_us(inserted_timestamp) - epoch_us(block_timestamp) > 86400000000) AS late_rows,
       count(*) FILTER (WHERE to_address IS NULL) AS null_receivers,
       max((epoch_us(inserted_timestamp) - epoch_us(block_timestamp)) / 3.6e9) AS max_lag_hours
FROM r GROUP BY chain, block_date
