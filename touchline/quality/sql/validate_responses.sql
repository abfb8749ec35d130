-- with: feeds/response_verdicts
SELECT table_name, response_id, pull_id, verdict, records FROM response_verdicts
