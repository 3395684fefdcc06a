-- Campaign-token multichain transfers with every feed quote of their own minute.
SELECT c.campaign_id, m.tx_hash, m.event_index, m.ts AS block_time, m.from_address, m.amount, q.price,
       m.amount * q.price AS amount_usd
FROM mt m JOIN camp c ON m.chain = c.chain AND m.token = c.token
LEFT JOIN fq q ON q.chain = c.chain AND q.token = c.token AND q.minute = date_trunc('minute', m.ts)
             AND q.minute >= CAST(c.feed_start AS TIMESTAMP) AND q.minute < CAST(c.feed_end + 1 AS TIMESTAMP)
WHERE m.ts >= CAST(c.price_start AS TIMESTAMP) AND m.ts < CAST(c.price_end + 1 AS TIMESTAMP)
