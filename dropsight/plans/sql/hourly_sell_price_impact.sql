-- Recipients' sends per observation hour beside the mean feed price of that hour and the next.
, hours AS (
    SELECT campaign_id, chain, token,
           unnest(generate_series(date_trunc('hour', observe_start), date_trunc('hour', observe_end), INTERVAL 1 HOUR)) AS hour
    FROM camp
),
sn AS (
    SELECT c.campaign_id, date_trunc('hour', t.ts) AS hour, sum(t.raw_amount) AS raw_sent,
           count(DISTINCT t.from_address) AS senders
    FROM tt t JOIN camp c ON t.chain = c.chain AND t.token = c.token
    WHERE t.ts BETWEEN c.observe_start AND c.observe_end
      AND t.from_address IN (SELECT wallet FROM pos q WHERE q.campaign_id = c.campaign_id AND q.wallet IS NOT NULL)
    GROUP BY ALL
),
hp AS (
    SELECT c.campaign_id, date_trunc('hour', q.minute) AS hour, avg(q.price) AS mean_price
    FROM camp c JOIN fq q ON q.chain = c.chain AND q.token = c.token
    GROUP BY ALL
)
SELECT h.campaign_id, h.hour,
       CAST(coalesce(sn.raw_sent, 0) AS DECIMAL(38, 0)) AS raw_sent,
       coalesce(sn.senders, 0) AS senders,
       cur.mean_price, nxt.mean_price AS next_mean_price,
       CASE WHEN cur.mean_price <> 0 THEN nxt.mean_price / cur.mean_price - 1 END AS price_change
FROM hours h
LEFT JOIN sn ON sn.campaign_id = h.campaign_id AND sn.hour = h.hour
LEFT JOIN hp cur ON cur.campaign_id = h.campaign_id AND cur.hour = h.hour
LEFT JOIN hp nxt ON nxt.campaign_id = h.campaign_id AND nxt.hour = h.hour + INTERVAL 1 HOUR
