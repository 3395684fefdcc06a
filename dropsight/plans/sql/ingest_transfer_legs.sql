-- The leg ledger with hex text addresses and verbatim repeats removed.
SELECT chain, tx_hash, event_index, block_number, ts AS block_time, token, wallet, direction,
       amount_raw AS raw_amount
FROM lg
