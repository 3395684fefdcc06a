-- Send and receive legs of the clean curated transfers.
SELECT chain, tx_hash, event_index, ts AS block_time, token, from_address AS wallet, 'send' AS direction,
       -raw_amount AS raw_amount FROM tt
UNION ALL
SELECT chain, tx_hash, event_index, ts, token, to_address, 'receive', raw_amount FROM tt
