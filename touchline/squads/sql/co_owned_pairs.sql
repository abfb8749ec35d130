-- with: squads/holdings
WITH owned AS (SELECT *, count(*) OVER (PARTITION BY player_code) AS owners FROM holdings)
SELECT a.player_code AS player_a, b.player_code AS player_b, count(*) AS squads,
       a.owners AS owners_a, b.owners AS owners_b,
       count(*) * (SELECT count(DISTINCT squad_id) FROM holdings) / (a.owners * b.owners) AS lift
FROM owned a JOIN owned b ON a.squad_id = b.squad_id AND a.player_code < b.player_code
GROUP BY player_a, player_b, owners_a, owners_b HAVING count(*) >= 3
