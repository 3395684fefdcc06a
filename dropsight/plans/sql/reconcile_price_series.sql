-- Curated implied mean price against the feed-joined multichain mean price per day.
, lft AS (
    SELECT c.campaign_id, t.day AS price_date, avg(t.amount_usd / NULLIF(t.amount, 0)) AS p
    FROM tt t JOIN camp c ON t.chain = c.chain AND t.token = c.token
    WHERE t.day BETWEEN c.feed_start AND c.feed_end GROUP BY ALL
),
rows_ AS (
    SELECT c.campaign_id, m.ts, m.day, (m.amount IS NOT NULL AND m.amount <> 0) AS nonzero, c.chain, c.token, c.feed_start, c.feed_end
    FROM mt m JOIN camp c ON m.chain = c.chain AND m.token = c.token
    WHERE m.ts >= CAST(c.price_start AS TIMESTAMP) AND m.ts < CAST(c.price_end + 1 AS TIMESTAMP)
),
rgt AS (
    SELECT r.campaign_id, r.day AS price_date, avg(q.price) FILTER (WHERE r.nonzero) AS p
    FROM rows_ r LEFT JOIN fq q ON q.chain = r.chain AND q.token = r.token AND q.minute = date_trunc('minute', r.ts)
        AND q.minute >= CAST(r.feed_start AS TIMESTAMP) AND q.minute < CAST(r.feed_end + 1 AS TIMESTAMP)
    GROUP BY ALL
)
SELECT coalesce(lft.campaign_id, rgt.campaign_id) AS campaign_id, coalesce(lft.price_date, rgt.price_date) AS price_date,
       lft.p AS left_price, rgt.p AS right_price,
       (lft.p - rgt.p) / NULLIF(rgt.p, 0) AS rel_diff,
       CASE WHEN rgt.campaign_id IS NULL THEN 'left_only' WHEN lft.campaign_id IS NULL THEN 'right_only'
            WHEN lft.p IS NULL OR rgt.p IS NULL THEN 'missing_price' ELSE 'compared' END AS status
FROM lft FULL OUTER JOIN rgt ON lft.campaign_id = rgt.campaign_id AND lft.price_date = rgt.price_date
