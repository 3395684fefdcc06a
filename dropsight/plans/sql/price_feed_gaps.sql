-- Runs of missing minutes between each token's first and last quote.
, m AS (SELECT DISTINCT chain, token, minute FROM fq),
l AS (SELECT *, lag(minute) OVER (PARTITION BY chain, token ORDER BY minute) AS prev FROM m)
SELECT chain, token, prev + INTERVAL 1 MINUTE AS gap_start, minute - INTERVAL 1 MINUTE AS gap_end,
       CAST((epoch(minute) - epoch(prev)) / 60 - 1 AS BIGINT) AS missing_minutes
FROM l WHERE prev IS NOT NULL AND epoch(minute) - epoch(prev) > 60
