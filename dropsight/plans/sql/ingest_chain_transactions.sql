-- The clean transaction table: latest load per (chain, tx_hash).
SELECT chain, tx_hash, block_number, ts AS block_timestamp, day AS block_date, from_address, to_address,
       nonce, gas_used, gas_price, effective_gas_price, status, loaded AS inserted_timestamp
FROM tx
