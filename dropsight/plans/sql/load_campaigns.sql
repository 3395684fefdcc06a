-- Typed campaign periods with lower-case addresses.
SELECT campaign_id, chain, token, distributor, decimals, claim_start, claim_end, observe_start, observe_end,
       activity_start, activity_end, price_start, price_end, feed_start, feed_end, gas_start, gas_end,
       sold_at, kept_at
FROM camp
