-- Cumulative sold-out wallets and capped tokens sent, per observation day.
, days AS (
    SELECT campaign_id,
           CAST(unnest(generate_series(CAST(observe_start AS DATE), CAST(observe_end AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
    FROM camp
),
mem AS (SELECT p.campaign_id, p.wallet, p.received FROM pos p WHERE p.wallet IS NOT NULL),
snd AS (
    SELECT c.campaign_id, t.from_address AS wallet, t.day, sum(t.raw_amount) AS sent
    FROM tt t JOIN camp c ON t.chain = c.chain AND t.token = c.token
    WHERE t.ts BETWEEN c.observe_start AND c.observe_end
    GROUP BY ALL
),
wd AS (
    SELECT d.campaign_id, d.day, m.wallet, m.received,
           (SELECT coalesce(sum(s.sent), 0) FROM snd s
             WHERE s.campaign_id = m.campaign_id AND s.wallet = m.wallet AND s.day <= d.day) AS sent_d
    FROM days d LEFT JOIN mem m ON m.campaign_id = d.campaign_id
)
SELECT w.campaign_id, w.day, count(w.wallet) AS total_wallets,
       count(*) FILTER (WHERE w.wallet IS NOT NULL
                          AND CAST(w.sent_d AS HUGEINT) * 1000000 >= CAST(w.received AS HUGEINT) * c.sold_micro) AS sold_wallets,
       CAST(count(*) FILTER (WHERE w.wallet IS NOT NULL
                          AND CAST(w.sent_d AS HUGEINT) * 1000000 >= CAST(w.received AS HUGEINT) * c.sold_micro) AS DOUBLE)
           * 100 / NULLIF(count(w.wallet), 0) AS pct_wallets_sold,
       CAST(coalesce(sum(least(w.sent_d, w.received)), 0) AS DECIMAL(38, 0)) AS tokens_sent,
       CAST(sum(least(w.sent_d, w.received)) AS DOUBLE) * 100 / NULLIF(CAST(sum(w.received) AS DOUBLE), 0) AS pct_tokens_sold
FROM wd w JOIN camp c ON c.campaign_id = w.campaign_id
GROUP BY w.campaign_id, w.day
