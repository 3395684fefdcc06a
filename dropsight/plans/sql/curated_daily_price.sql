-- Implied USD price statistics of the campaign token per feed-window day.
SELECT c.campaign_id, t.day AS price_date,
       avg(t.amount_usd / NULLIF(t.amount, 0)) AS avg_price,
       min(t.amount_usd / NULLIF(t.amount, 0)) AS min_price,
       max(t.amount_usd / NULLIF(t.amount, 0)) AS max_price,
       count(*) AS transfer_count
FROM tt t JOIN camp c ON t.chain = c.chain AND t.token = c.token
WHERE t.day BETWEEN c.feed_start AND c.feed_end
GROUP BY ALL
