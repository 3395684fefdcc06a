-- Recipients' sends grouped into bursts separated by more than 30 quiet minutes.
, s AS (
    SELECT c.campaign_id, t.from_address AS wallet, t.ts, t.tx_hash, t.event_index, t.raw_amount
    FROM tt t JOIN camp c ON t.chain = c.chain AND t.token = c.token
    WHERE t.ts BETWEEN c.observe_start AND c.observe_end
      AND t.from_address IN (SELECT wallet FROM pos q WHERE q.campaign_id = c.campaign_id AND q.wallet IS NOT NULL)
),
g AS (
    SELECT *, lag(ts) OVER (PARTITION BY campaign_id, wallet ORDER BY ts, tx_hash, event_index) AS prev FROM s
),
n AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY campaign_id, wallet ORDER BY ts, tx_hash, event_index
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM g
)
SELECT campaign_id, wallet, CAST(session_no AS INTEGER) AS session_no, min(ts) AS session_start,
       max(ts) AS session_end, count(*) AS sends, CAST(sum(raw_amount) AS DECIMAL(38, 0)) AS raw_sent
FROM n GROUP BY campaign_id, wallet, session_no
