-- Wallets receiving any leg in a transaction with a distributor claim send.
SELECT campaign_id, wallet, received, pair_count FROM recv
