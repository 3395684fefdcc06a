-- The minute feed keyed by chain, hex token and minute, conflicting quotes kept.
SELECT blockchain AS chain, '0x' || lower(hex(contract_address)) AS token, timezone('UTC', minute) AS minute,
       price, symbol, decimals
FROM (SELECT DISTINCT * FROM token_prices)
