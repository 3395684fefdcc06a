-- Quotes at least three times above or below the median of the token's other quotes within an hour.
, q AS (SELECT row_number() OVER () AS rid, chain, token, minute, price FROM fq),
ref AS (
    SELECT a.rid, median(b.price) AS reference_price
    FROM q a JOIN fq b ON b.chain = a.chain AND b.token = a.token
        AND b.minute BETWEEN a.minute - INTERVAL 60 MINUTE AND a.minute + INTERVAL 60 MINUTE AND b.minute <> a.minute
    GROUP BY a.rid
)
SELECT q.chain, q.token, q.minute, q.price, r.reference_price, q.price / r.reference_price AS ratio
FROM q JOIN ref r ON r.rid = q.rid
WHERE q.price / r.reference_price >= 3 OR q.price / r.reference_price <= 1.0 / 3
