-- The 20 addresses that received most of the token from recipients, per campaign.
, flows AS (
    SELECT c.campaign_id, c.decimals, t.from_address AS sender, t.to_address AS destination, t.raw_amount
    FROM tt t JOIN camp c ON t.chain = c.chain AND t.token = c.token
    WHERE t.ts BETWEEN c.observe_start AND c.observe_end AND t.to_address IS NOT NULL
      AND t.from_address IN (SELECT wallet FROM pos q WHERE q.campaign_id = c.campaign_id AND q.wallet IS NOT NULL)
),
per_dest AS (
    SELECT campaign_id, destination, decimals, sum(raw_amount) AS raw, count(DISTINCT sender) AS senders,
           count(*) AS transfers
    FROM flows GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY raw DESC, destination) AS rank FROM per_dest
)
SELECT campaign_id, CAST(rank AS INTEGER) AS rank, destination, CAST(raw AS DOUBLE) / pow(10, decimals) AS amount,
       senders, transfers
FROM ranked WHERE rank <= 20
