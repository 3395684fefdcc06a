-- Transfers, distinct parties and volumes per chain, token and day of the multichain ledger.
SELECT chain, token, block_date AS day, count(*) AS transfers,
       count(DISTINCT from_address) AS senders, count(DISTINCT to_address) AS receivers,
       sum(amount) AS volume, sum(amount_usd) AS volume_usd,
       CAST(count(amount_usd) AS DOUBLE) / count(*) AS priced_share
FROM mt GROUP BY ALL
