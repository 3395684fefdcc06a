-- Inflow, outflow and net of the token per recipient up to the end of observation.
SELECT p.campaign_id, p.wallet,
       CAST(coalesce(sum(t.raw_amount) FILTER (WHERE t.to_address = p.wallet), 0) AS DECIMAL(38, 0)) AS inflow,
       CAST(coalesce(sum(t.raw_amount) FILTER (WHERE t.from_address = p.wallet), 0) AS DECIMAL(38, 0)) AS outflow,
       CAST(coalesce(sum(t.raw_amount) FILTER (WHERE t.to_address = p.wallet), 0)
            - coalesce(sum(t.raw_amount) FILTER (WHERE t.from_address = p.wallet), 0) AS DECIMAL(38, 0)) AS net
FROM pos p JOIN camp c ON c.campaign_id = p.campaign_id
LEFT JOIN tt t ON t.chain = c.chain AND t.token = c.token AND t.ts <= c.observe_end
             AND (t.to_address = p.wallet OR t.from_address = p.wallet)
WHERE p.wallet IS NOT NULL
GROUP BY p.campaign_id, p.wallet
