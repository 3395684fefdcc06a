-- Shared prelude of the DuckDB statements beside the plans: the clean forms
-- of the provider tables, registered as views under their own names.  Times
-- become naive UTC timestamps, addresses lower-case 0x text.
WITH camp AS (
    SELECT campaign_id, chain,
           lower(token_address) AS token,
           lower(distributor_address) AS distributor,
           decimals,
           strptime(regexp_replace(trim(claim_start), '\s+UTC$', ''), '%Y-%m-%d %H:%M:%S') AS claim_start,
           strptime(regexp_replace(trim(claim_end), '\s+UTC$', ''), '%Y-%m-%d %H:%M:%S') AS claim_end,
           strptime(regexp_replace(trim(observe_start), '\s+UTC$', ''), '%Y-%m-%d %H:%M:%S') AS observe_start,
           strptime(regexp_replace(trim(observe_end), '\s+UTC$', ''), '%Y-%m-%d %H:%M:%S') AS observe_end,
           CAST(activity_start AS DATE) AS activity_start, CAST(activity_end AS DATE) AS activity_end,
           CAST(price_start AS DATE) AS price_start, CAST(price_end AS DATE) AS price_end,
           CAST(feed_start AS DATE) AS feed_start, CAST(feed_end AS DATE) AS feed_end,
           CAST(gas_start AS DATE) AS gas_start, CAST(gas_end AS DATE) AS gas_end,
           sold_at, kept_at,
           CAST(round(sold_at * 1000000) AS HUGEINT) AS sold_micro,
           CAST(round(kept_at * 1000000) AS HUGEINT) AS kept_micro
    FROM campaigns
),
tt AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT chain, lower(tx_hash) AS tx_hash, event_index, block_number,
               timezone('UTC', block_timestamp) AS ts,
               CAST(timezone('UTC', block_timestamp) AS DATE) AS day,
               lower(contract_address) AS token,
               lower(from_address) AS from_address,
               lower(to_address) AS to_address,
               raw_amount, amount, amount_usd,
               timezone('UTC', inserted_timestamp) AS loaded,
               row_number() OVER (PARTITION BY chain, lower(tx_hash), event_index
                                  ORDER BY inserted_timestamp DESC, amount_usd DESC NULLS LAST) AS rn
        FROM token_transfers)
    WHERE rn = 1
),
tx AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT chain, lower(tx_hash) AS tx_hash, block_number,
               timezone('UTC', block_timestamp) AS ts,
               CAST(timezone('UTC', block_timestamp) AS DATE) AS day,
               lower(from_address) AS from_address, lower(to_address) AS to_address,
               nonce, gas_used, gas_price, effective_gas_price, status,
               timezone('UTC', inserted_timestamp) AS loaded,
               row_number() OVER (PARTITION BY chain, lower(tx_hash)
                                  ORDER BY inserted_timestamp DESC, effective_gas_price DESC NULLS LAST,
                                           gas_price DESC NULLS LAST) AS rn
        FROM chain_transactions)
    WHERE rn = 1
),
mt AS (
    SELECT blockchain AS chain,
           '0x' || lower(hex(tx_hash)) AS tx_hash,
           evt_index AS event_index,
           block_number,
           symbol,
           timezone('UTC', block_time) AS ts,
           CAST(timezone('UTC', block_time) AS DATE) AS day,
           block_date,
           '0x' || lower(hex(contract_address)) AS token,
           CASE WHEN "from" IS NOT NULL THEN '0x' || lower(hex("from")) END AS from_address,
           CASE WHEN "to" IS NOT NULL THEN '0x' || lower(hex("to")) END AS to_address,
           amount,
           CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 18)) AS amount_dec,
           amount_usd
    FROM (SELECT DISTINCT * FROM multichain_transfers)
),
lg AS (
    SELECT blockchain AS chain,
           '0x' || lower(hex(evt_tx_hash)) AS tx_hash,
           evt_index AS event_index,
           evt_block_number AS block_number,
           timezone('UTC', evt_block_time) AS ts,
           CAST(timezone('UTC', evt_block_time) AS DATE) AS day,
           '0x' || lower(hex(token_address)) AS token,
           '0x' || lower(hex(wallet_address)) AS wallet,
           transfer_type AS direction,
           amount_raw
    FROM (SELECT DISTINCT * FROM transfer_legs)
),
fq AS (
    SELECT blockchain AS chain, '0x' || lower(hex(contract_address)) AS token,
           timezone('UTC', minute) AS minute, price
    FROM token_prices
)
