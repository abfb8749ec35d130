SELECT fixture_code, f.event AS fixture_event, h.event AS history_event, count(*) AS history_rows
FROM player_histories h JOIN fixtures f ON f.code = h.fixture_code
WHERE f.event IS DISTINCT FROM h.event
GROUP BY ALL
