-- with: feeds/history_fields
-- with: feeds/current_id_lookups
-- with: squads/final_picks
WITH latest AS (
    SELECT * FROM history_fields
    QUALIFY row_number()
        OVER (PARTITION BY element, fixture ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT h.player_code, h.fixture_code, h.event, h.points AS old_points, r.points AS new_points,
       r.fetched_at AS seen_at,
       (SELECT count(DISTINCT squad_id) FROM final_picks k
        WHERE k.player_code = h.player_code AND k.event = h.event AND k.slot BETWEEN 1 AND 11
       ) AS squads_affected
FROM latest r
JOIN current_id_lookups p ON p.kind = 'player' AND p.id = r.element
JOIN current_id_lookups f ON f.kind = 'fixture' AND f.id = r.fixture
JOIN player_histories h ON h.player_code = p.code AND h.fixture_code = f.code
WHERE r.fetched_at > h.updated_at AND h.points <> r.points
