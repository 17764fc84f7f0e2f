-- needs: block_unrepaired_fact
SELECT * FROM block_unrepaired_fact WHERE offer_id IN (2, 3, 4, 5, 6) ORDER BY quantity
