-- Every claim receiver per campaign (NULL receiver as one row).
SELECT campaign_id, wallet, received, claim_count FROM recv
