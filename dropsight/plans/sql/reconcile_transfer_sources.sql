-- Transfer-by-transfer comparison of the curated and multichain providers.
, l AS (SELECT chain, tx_hash, CAST(event_index AS BIGINT) AS event_index, amount FROM tt),
r AS (SELECT chain, tx_hash, event_index, amount FROM mt WHERE chain IN (SELECT DISTINCT chain FROM tt)),
j AS (
    SELECT coalesce(l.chain, r.chain) AS chain, coalesce(l.tx_hash, r.tx_hash) AS tx_hash,
           coalesce(l.event_index, r.event_index) AS event_index, l.amount AS left_amount, r.amount AS right_amount,
           l.chain IS NOT NULL AS in_l, r.chain IS NOT NULL AS in_r
    FROM l FULL OUTER JOIN r ON l.chain = r.chain AND l.tx_hash = r.tx_hash AND l.event_index = r.event_index
)
SELECT chain, tx_hash, event_index, left_amount, right_amount,
       CASE WHEN NOT in_l THEN 'right_only' WHEN NOT in_r THEN 'left_only'
            WHEN left_amount IS NULL AND right_amount IS NULL THEN 'match'
            WHEN abs(left_amount - right_amount) <= 1e-9 * greatest(abs(left_amount), abs(right_amount)) THEN 'match'
            ELSE 'mismatch' END AS status
FROM j
