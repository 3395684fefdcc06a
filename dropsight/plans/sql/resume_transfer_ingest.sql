-- The table built by load-day batches equals the clean table (these columns).
SELECT chain, tx_hash, event_index, ts AS block_timestamp, raw_amount, amount_usd, loaded AS inserted_timestamp
FROM tt
