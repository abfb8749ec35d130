-- with: reports/club_players
-- with: reports/player_form
SELECT * FROM club_players JOIN player_form USING (player_code)
WHERE short_name IN ('VYR', 'QEL') AND total_points >= 30
