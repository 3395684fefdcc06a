-- Every holder's balance on every day, then counts and the ten largest.
, days AS (
    SELECT campaign_id, chain, token, distributor, CAST(claim_start AS DATE) AS first_day,
           CAST(unnest(generate_series(CAST(claim_start AS DATE) - 1, CAST(observe_end AS DATE),
                                       INTERVAL 1 DAY)) AS DATE) AS day
    FROM camp
),
flows AS (
    SELECT chain, token, day, to_address AS wallet, raw_amount AS change FROM tt
    UNION ALL SELECT chain, token, day, from_address, -raw_amount FROM tt
),
held AS (
    SELECT d.campaign_id, d.day, d.first_day, f.wallet, sum(f.change) AS raw
    FROM days d JOIN flows f ON f.chain = d.chain AND f.token = d.token AND f.day <= d.day
    WHERE f.wallet <> d.distributor AND f.wallet <> '0x' || repeat('0', 40)
    GROUP BY ALL HAVING sum(f.change) > 0
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY campaign_id, day ORDER BY raw DESC) AS place FROM held),
totals AS (
    SELECT campaign_id, day, count(*) AS holders, sum(raw) AS raw_held,
           sum(raw) FILTER (WHERE place <= 10) AS top
    FROM ranked GROUP BY campaign_id, day
),
news AS (
    SELECT h.campaign_id, h.day, count(*) AS n FROM held h
    LEFT JOIN held b ON b.campaign_id = h.campaign_id AND b.wallet = h.wallet AND b.day = h.day - 1
    WHERE b.wallet IS NULL GROUP BY ALL
),
losses AS (
    SELECT b.campaign_id, b.day + 1 AS day, count(*) AS n FROM held b
    LEFT JOIN held h ON b.campaign_id = h.campaign_id AND b.wallet = h.wallet AND b.day = h.day - 1
    WHERE h.wallet IS NULL GROUP BY ALL
)
SELECT d.campaign_id, d.day, coalesce(t.holders, 0) AS holders, coalesce(n.n, 0) AS new_holders,
       coalesce(l.n, 0) AS lost_holders, CAST(coalesce(t.raw_held, 0) AS DECIMAL(38, 0)) AS raw_held,
       CAST(t.top AS DOUBLE) * 100 / CAST(t.raw_held AS DOUBLE) AS top10_pct
FROM days d
LEFT JOIN totals t ON t.campaign_id = d.campaign_id AND t.day = d.day
LEFT JOIN news n ON n.campaign_id = d.campaign_id AND n.day = d.day
LEFT JOIN losses l ON l.campaign_id = d.campaign_id AND l.day = d.day
WHERE d.day >= d.first_day
