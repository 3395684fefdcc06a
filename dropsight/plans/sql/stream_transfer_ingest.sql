-- The table kept current by the transfer stream equals the clean table (these columns).
SELECT chain, tx_hash, event_index, ts AS block_timestamp, day AS block_date,
       token AS contract_address, from_address, to_address, raw_amount, amount, amount_usd,
       loaded AS inserted_timestamp
FROM tt
