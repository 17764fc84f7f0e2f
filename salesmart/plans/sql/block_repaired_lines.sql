-- needs: block_current_lines
SELECT * REPLACE (CASE WHEN offer_id = 2 AND quantity < 11 THEN 1 ELSE offer_id END AS offer_id)
FROM block_current_lines
