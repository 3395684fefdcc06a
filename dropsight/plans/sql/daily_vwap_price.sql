-- Volume-weighted price, open, close and USD volume per campaign and feed-window day.
, r AS (
    SELECT c.campaign_id, t.day, t.ts, t.tx_hash, t.event_index, t.amount, t.amount_usd,
           (t.amount_usd IS NOT NULL AND t.amount > 0) AS priced
    FROM tt t JOIN camp c ON t.chain = c.chain AND t.token = c.token
    WHERE t.day BETWEEN c.feed_start AND c.feed_end
),
o AS (
    SELECT campaign_id, day,
           first(amount_usd / amount ORDER BY ts, tx_hash, event_index) AS open_price,
           first(amount_usd / amount ORDER BY ts DESC, tx_hash DESC, event_index DESC) AS close_price
    FROM r WHERE priced GROUP BY ALL
)
SELECT r.campaign_id, r.day AS price_date,
       sum(r.amount_usd) FILTER (WHERE r.priced) / NULLIF(sum(r.amount) FILTER (WHERE r.priced), 0) AS vwap,
       any_value(o.open_price) AS open_price, any_value(o.close_price) AS close_price,
       sum(r.amount_usd) FILTER (WHERE r.priced) AS volume_usd, count(*) AS transfer_count
FROM r LEFT JOIN o ON o.campaign_id = r.campaign_id AND o.day = r.day
GROUP BY r.campaign_id, r.day
