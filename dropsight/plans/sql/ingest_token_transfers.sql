-- The clean curated transfer table: latest load per (chain, tx_hash, event_index).
SELECT chain, tx_hash, event_index, block_number, ts AS block_timestamp, day AS block_date,
       token AS contract_address, from_address, to_address, raw_amount, amount, amount_usd,
       loaded AS inserted_timestamp
FROM tt
