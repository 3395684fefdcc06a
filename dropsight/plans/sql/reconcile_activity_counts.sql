-- Daily claim counts of both providers side by side.
, a AS (
    SELECT c.campaign_id, t.day AS date, count(*) AS n
    FROM tt t JOIN camp c ON t.chain = c.chain AND t.token = c.token AND t.from_address = c.distributor
    WHERE t.day BETWEEN c.activity_start AND c.activity_end GROUP BY ALL
),
b AS (
    SELECT c.campaign_id, m.day AS date, count(*) AS n
    FROM mt m JOIN camp c ON m.chain = c.chain AND m.token = c.token AND m.from_address = c.distributor
    WHERE m.day BETWEEN c.activity_start AND c.activity_end GROUP BY ALL
)
SELECT coalesce(a.campaign_id, b.campaign_id) AS campaign_id, coalesce(a.date, b.date) AS date,
       coalesce(a.n, 0) AS curated_claims, coalesce(b.n, 0) AS ledger_claims,
       coalesce(a.n, 0) - coalesce(b.n, 0) AS diff,
       CASE WHEN coalesce(a.n, 0) = coalesce(b.n, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM a FULL OUTER JOIN b ON a.campaign_id = b.campaign_id AND a.date = b.date
