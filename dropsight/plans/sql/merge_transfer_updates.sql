-- A stored table upserted from two load batches equals the clean table.
SELECT chain, tx_hash, event_index, block_number, ts AS block_timestamp, day AS block_date,
       token AS contract_address, from_address, to_address, raw_amount, amount, amount_usd,
       loaded AS inserted_timestamp
FROM tt
