-- with: reports/club_players
WITH watchlists(short_name, min_points, surnames) AS (
    VALUES ('VYR', 50, ['Brundavik', 'Oskerell', 'Tälvenor', 'D Arvoke', 'Mirzanté']),
           ('QEL', 80, ['Kovrenne', 'Ulmarsk', 'Jendrovál', 'Pellistrom', 'Süldane'])
)
SELECT short_name, event, second_name, sum(minutes_played)::BIGINT AS minutes_played
FROM club_players JOIN watchlists USING (short_name) JOIN player_histories USING (player_code)
WHERE total_points >= min_points AND list_contains(surnames, second_name)
GROUP BY ALL
