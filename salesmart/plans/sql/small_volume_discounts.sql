-- needs: block_current_lines
SELECT DISTINCT discount FROM block_current_lines WHERE offer_id = 2 AND quantity < 11
