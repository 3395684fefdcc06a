-- Chain and block days with rows loaded after 2025-06-01 00:00:00 UTC.
SELECT 'token_transfers' AS source, chain, CAST(timezone('UTC', block_timestamp) AS DATE) AS block_date,
       count(*) AS new_rows, min(inserted_timestamp) AS first_load, max(inserted_timestamp) AS last_load
FROM token_transfers WHERE inserted_timestamp > TIMESTAMPTZ '2025-06-01 00:00:00+00' GROUP BY ALL
UNION ALL
SELECT 'chain_transactions', chain, CAST(timezone('UTC', block_timestamp) AS DATE),
       count(*), min(inserted_timestamp), max(inserted_timestamp)
FROM chain_transactions WHERE inserted_timestamp > TIMESTAMPTZ '2025-06-01 00:00:00+00' GROUP BY ALL
