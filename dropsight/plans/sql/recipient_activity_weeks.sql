-- Recipients that signed a transaction in each whole week after their first claim.
, member AS (
    SELECT p.campaign_id, c.chain, p.wallet, p.first_claim,
           (SELECT max(ts) FROM tx WHERE tx.chain = c.chain) AS latest
    FROM pos p JOIN camp c ON c.campaign_id = p.campaign_id WHERE p.wallet IS NOT NULL
),
earlier AS (
    SELECT DISTINCT m.campaign_id, m.wallet FROM member m
    JOIN tx ON tx.chain = m.chain AND tx.from_address = m.wallet AND tx.ts < m.first_claim
),
member_week AS (
    SELECT m.*, e.wallet IS NULL AS is_new, w.week,
           m.first_claim + to_days(CAST(7 * w.week AS INTEGER)) AS lo, m.first_claim + to_days(CAST(7 * w.week + 7 AS INTEGER)) AS hi
    FROM member m LEFT JOIN earlier e ON e.campaign_id = m.campaign_id AND e.wallet = m.wallet
    JOIN (SELECT unnest(range(0, 100)) AS week) w ON m.first_claim + to_days(CAST(7 * w.week + 7 AS INTEGER)) <= m.latest
),
used AS (
    SELECT DISTINCT m.campaign_id, m.wallet, m.week FROM member_week m
    JOIN tx ON tx.chain = m.chain AND tx.from_address = m.wallet AND tx.ts >= m.lo AND tx.ts < m.hi
)
SELECT m.campaign_id, m.is_new, CAST(m.week AS INTEGER) AS week, count(*) AS observed, count(u.wallet) AS active,
       count(u.wallet) * 100.0 / count(*) AS pct_active
FROM member_week m LEFT JOIN used u ON u.campaign_id = m.campaign_id AND u.wallet = m.wallet AND u.week = m.week
GROUP BY m.campaign_id, m.is_new, m.week
