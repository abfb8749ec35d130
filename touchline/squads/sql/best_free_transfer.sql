-- with: squads/holdings
WITH members AS (
    SELECT squad_id, code, list(code) OVER squad AS codes, list(team_id) OVER squad AS clubs,
           sum(now_cost) OVER squad AS squad_cost
    FROM holdings JOIN player_current_status ON code = player_code
    WINDOW squad AS (PARTITION BY squad_id)
),
tradable AS (
    SELECT code, element_type, team_id, now_cost, form FROM player_current_status
    WHERE team_id IS NOT NULL AND now_cost > 0
)
SELECT squad_id, sell.code AS sell_code, buy.code AS buy_code,
       (buy.form - sell.form)::DOUBLE AS gain,
       (squad_cost - sell.now_cost + buy.now_cost)::BIGINT AS cost_after
FROM members
JOIN tradable sell USING (code)
JOIN tradable buy ON buy.element_type = sell.element_type AND buy.form > sell.form
WHERE cost_after <= 1000 AND NOT list_contains(codes, buy.code)
  AND len([club FOR club IN clubs IF club = buy.team_id]) - (sell.team_id = buy.team_id)::INT < 3
QUALIFY row_number()
    OVER (PARTITION BY squad_id ORDER BY gain DESC, cost_after, sell_code, buy_code) = 1
