-- The multichain ledger with hex text addresses and verbatim repeats removed.
SELECT chain, tx_hash, event_index, block_number, ts AS block_time, block_date, token AS contract_address,
       symbol, from_address, to_address, amount, amount_usd
FROM mt
