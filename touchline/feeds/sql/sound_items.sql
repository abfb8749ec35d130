-- with: feeds/response_verdicts
SELECT * FROM landed_items
SEMI JOIN (SELECT * FROM response_verdicts WHERE verdict = 'sound') USING (feed, response_id)
