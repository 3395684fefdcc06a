-- Feed minutes with two or more distinct prices for one token.
SELECT chain, token, minute, count(*) AS quotes, count(DISTINCT price) AS distinct_prices,
       min(price) AS min_price, max(price) AS max_price
FROM fq GROUP BY ALL HAVING count(DISTINCT price) >= 2
