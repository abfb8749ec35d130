-- with: squads/final_picks
SELECT DISTINCT squad_id, player_code FROM final_picks
QUALIFY event = max(event) OVER (PARTITION BY squad_id)
