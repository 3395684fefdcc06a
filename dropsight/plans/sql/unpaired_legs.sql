-- Transfers whose legs are not exactly one send and one receive summing to zero.
SELECT blockchain AS chain, '0x' || lower(hex(evt_tx_hash)) AS tx_hash, evt_index AS event_index,
       count(*) FILTER (WHERE transfer_type = 'send') AS send_legs,
       count(*) FILTER (WHERE transfer_type = 'receive') AS receive_legs,
       CAST(sum(amount_raw) AS DECIMAL(38, 0)) AS net_amount
FROM transfer_legs GROUP BY ALL
HAVING NOT (count(*) FILTER (WHERE transfer_type = 'send') = 1 AND count(*) FILTER (WHERE transfer_type = 'receive') = 1
            AND count(*) = 2 AND sum(amount_raw) = 0)
