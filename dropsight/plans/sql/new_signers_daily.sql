-- First-time and returning signers per chain and day.
, act AS (SELECT DISTINCT chain, from_address, day FROM tx),
firsts AS (SELECT chain, from_address, min(day) AS first_day FROM act GROUP BY ALL),
per_day AS (
    SELECT a.chain, a.day AS tx_date, count(*) AS signers,
           count(*) FILTER (WHERE f.first_day = a.day) AS new_signers
    FROM act a JOIN firsts f ON f.chain = a.chain AND f.from_address IS NOT DISTINCT FROM a.from_address
    GROUP BY ALL
)
SELECT chain, tx_date, signers, new_signers, signers - new_signers AS returning_signers,
       CAST(sum(new_signers) OVER (PARTITION BY chain ORDER BY tx_date) AS BIGINT) AS cumulative_signers
FROM per_day
