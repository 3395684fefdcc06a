-- Feed minutes whose mean price moved 20% or more from the previous quoted minute.
, m AS (SELECT chain, token, minute, avg(price) AS price FROM fq GROUP BY ALL),
l AS (
    SELECT *, lag(minute) OVER w AS prev_minute, lag(price) OVER w AS prev_price FROM m
    WINDOW w AS (PARTITION BY chain, token ORDER BY minute)
)
SELECT chain, token, minute, prev_minute, prev_price, price, price / prev_price - 1 AS change
FROM l WHERE prev_minute IS NOT NULL AND abs(price / prev_price - 1) >= 0.2
