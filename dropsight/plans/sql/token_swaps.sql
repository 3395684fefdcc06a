-- Transactions whose signer gave one token and got one other.
SELECT chain, tx_hash, block_timestamp, trader, sold_token, raw_sold, bought_token, raw_bought,
       EXISTS (SELECT 1 FROM pos p JOIN camp c USING (campaign_id)
               WHERE c.chain = s.chain AND c.token = s.sold_token AND p.wallet = s.trader) AS sells_claim
FROM (SELECT chain, tx_hash, any_value(ts) AS block_timestamp, any_value(signer) AS trader,
             max(CASE WHEN net < 0 THEN token END) AS sold_token, -min(net) AS raw_sold,
             max(CASE WHEN net > 0 THEN token END) AS bought_token, max(net) AS raw_bought
      FROM (SELECT x.chain, x.tx_hash, x.ts, x.from_address AS signer, t.token,
                   CAST(sum(CASE WHEN t.to_address = x.from_address THEN t.raw_amount ELSE 0 END)
                        - sum(CASE WHEN t.from_address = x.from_address THEN t.raw_amount ELSE 0 END)
                        AS DECIMAL(38, 0)) AS net
            FROM tt t JOIN tx x ON t.chain = x.chain AND t.tx_hash = x.tx_hash
            GROUP BY ALL)
      GROUP BY chain, tx_hash
      HAVING count(*) FILTER (WHERE net < 0) = 1 AND count(*) FILTER (WHERE net > 0) = 1) s
