-- Each transfer valued at the nearest quoted minute within five minutes.
, rows_ AS (
    SELECT row_number() OVER () AS rid, c.campaign_id, c.chain, c.token, m.tx_hash, m.event_index, m.ts, m.amount,
           date_trunc('minute', m.ts) AS mm
    FROM mt m JOIN camp c ON m.chain = c.chain AND m.token = c.token
    WHERE m.ts >= CAST(c.price_start AS TIMESTAMP) AND m.ts < CAST(c.price_end + 1 AS TIMESTAMP)
),
pm AS (SELECT chain, token, minute, avg(price) AS price FROM fq GROUP BY ALL),
cand AS (
    SELECT r.rid, p.minute, p.price,
           row_number() OVER (PARTITION BY r.rid ORDER BY abs(epoch(p.minute) - epoch(r.mm)), p.minute) AS rk
    FROM rows_ r JOIN pm p ON p.chain = r.chain AND p.token = r.token
        AND p.minute BETWEEN r.mm - INTERVAL 5 MINUTE AND r.mm + INTERVAL 5 MINUTE
)
SELECT r.campaign_id, r.tx_hash, r.event_index, r.ts AS block_time, r.amount, c.minute AS quote_minute, c.price,
       r.amount * c.price AS amount_usd
FROM rows_ r LEFT JOIN cand c ON c.rid = r.rid AND c.rk = 1
