-- Waves of one sender's transfers of a token that reach 100 wallets, half of them within a week.
, moved AS (
    SELECT DISTINCT blockchain AS chain, tx_hash, evt_index, timezone('UTC', block_time) AS sent_at,
           '0x' || lower(hex(contract_address)) AS token, '0x' || lower(hex("from")) AS distributor,
           '0x' || lower(hex("to")) AS wallet
    FROM multichain_transfers WHERE "from" <> "to"
),
gaps AS (
    SELECT *, CASE WHEN sent_at <= lag(sent_at) OVER (PARTITION BY chain, token, distributor ORDER BY sent_at)
                              + INTERVAL 7 DAY THEN 0 ELSE 1 END AS starts
    FROM moved
),
waves AS (
    SELECT *, sum(starts) OVER (PARTITION BY chain, token, distributor ORDER BY sent_at
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wave
    FROM gaps
),
begun AS (
    SELECT *, min(sent_at) OVER (PARTITION BY chain, token, distributor, wave) AS started_at FROM waves
),
reached AS (
    SELECT chain, token, distributor, started_at, wallet, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS n
    FROM begun GROUP BY ALL
),
known AS (SELECT chain, token, wallet, min(sent_at) AS since FROM moved GROUP BY ALL)
SELECT r.chain, r.token, r.distributor, r.started_at, max(last_at) AS ended_at, count(*) AS recipients,
       CAST(sum(n) AS BIGINT) AS claims, count(*) FILTER (WHERE since >= first_at) AS new_holders,
       (SELECT min(campaign_id) FROM camp c
        WHERE c.chain = r.chain AND c.token = r.token AND c.distributor = r.distributor) AS campaign_id
FROM reached r JOIN known k ON r.chain = k.chain AND r.token = k.token AND r.wallet = k.wallet
GROUP BY r.chain, r.token, r.distributor, r.started_at
HAVING count(*) >= 100 AND 2 * count(*) FILTER (WHERE first_at < r.started_at + INTERVAL 7 DAY) >= count(*)
