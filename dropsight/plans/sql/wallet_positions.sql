-- Per campaign and non-NULL claim recipient: received, sent, capped and class.
SELECT campaign_id, wallet, received, sent, sent_capped, is_sold, is_kept
FROM pos WHERE wallet IS NOT NULL
