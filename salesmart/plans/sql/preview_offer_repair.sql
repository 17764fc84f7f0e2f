-- needs: block_current_lines
SELECT line_id, quantity, offer_id AS old_offer_id, new_offer_id, offer_id IS DISTINCT FROM new_offer_id AS changed
FROM (SELECT *, CASE WHEN offer_id = 2 AND quantity < 11 THEN 1 ELSE offer_id END AS new_offer_id
      FROM block_current_lines)
