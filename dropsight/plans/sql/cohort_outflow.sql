-- Gross sends of the token by each non-NULL recipient in observation.
SELECT campaign_id, wallet, sent, send_count FROM pos
WHERE wallet IS NOT NULL AND send_count > 0
