-- Climb from each recipient to the payer of its first payment, one step at a time.
, payments AS (
    SELECT chain, lower(tx_hash) AS tx_hash, trace_index, timezone('UTC', block_timestamp) AS ts,
           lower(from_address) AS payer, lower(to_address) AS address, raw_amount
    FROM native_transfers
    QUALIFY row_number() OVER (PARTITION BY chain, lower(tx_hash), trace_index
                               ORDER BY inserted_timestamp DESC, raw_amount DESC NULLS LAST) = 1
),
funded AS (
    SELECT chain, address, payer, ts, (ts, tx_hash, trace_index) AS paid
    FROM payments WHERE raw_amount > 0 AND payer <> address
    QUALIFY row_number() OVER (PARTITION BY chain, address ORDER BY ts, tx_hash, trace_index) = 1
),
known AS (SELECT DISTINCT chain, lower(address) AS address FROM address_labels),
members AS (
    SELECT p.campaign_id, c.chain, p.wallet, p.first_claim FROM pos p JOIN camp c USING (campaign_id)
    WHERE p.wallet IS NOT NULL
),
climbed AS (
    SELECT * FROM (
        WITH RECURSIVE climb AS (
            SELECT m.campaign_id, m.chain, m.wallet, f.payer AS reached, f.paid, 1 AS depth
            FROM members m JOIN funded f ON f.chain = m.chain AND f.address = m.wallet AND f.ts < m.first_claim
            WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.chain = f.chain AND k.address = f.payer)
            UNION ALL
            SELECT c.campaign_id, c.chain, c.wallet, f.payer, f.paid, c.depth + 1
            FROM climb c JOIN funded f ON f.chain = c.chain AND f.address = c.reached AND f.paid < c.paid
            WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.chain = f.chain AND k.address = f.payer)
        )
        SELECT campaign_id, wallet, arg_max(reached, depth) AS root, max(depth) AS depth
        FROM climb GROUP BY ALL)
)
SELECT m.campaign_id, m.wallet, f.payer AS funder, f.ts AS funded_at, coalesce(r.root, m.wallet) AS root,
       coalesce(r.depth, 0) AS depth,
       count(*) OVER (PARTITION BY m.campaign_id, coalesce(r.root, m.wallet)) AS group_size
FROM members m
LEFT JOIN funded f ON f.chain = m.chain AND f.address = m.wallet AND f.ts < m.first_claim
LEFT JOIN climbed r ON r.campaign_id = m.campaign_id AND r.wallet = m.wallet
