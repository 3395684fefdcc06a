-- Positions maintained by the transfer stream equal the batch wallet positions.
SELECT campaign_id, wallet, received, sent, sent_capped, is_sold, is_kept
FROM pos WHERE wallet IS NOT NULL
