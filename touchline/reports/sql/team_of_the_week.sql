WITH scores AS (
    SELECT event, player_code, element_type, coalesce(sum(points), 0)::BIGINT AS week_points
    FROM player_histories JOIN player_current_status ON code = player_code
    WHERE event IS NOT NULL AND element_type BETWEEN 1 AND 4
    GROUP BY ALL
),
eligible AS (
    SELECT *, row_number() OVER in_position <= [1, 3, 2, 1][element_type] AS required
    FROM scores
    WINDOW in_position AS (PARTITION BY event, element_type ORDER BY week_points DESC, player_code)
    QUALIFY row_number() OVER in_position <= [1, 5, 5, 3][element_type]
),
chosen AS (
    SELECT * EXCLUDE (required) FROM eligible
    QUALIFY required OR row_number()
        OVER (PARTITION BY event, required ORDER BY week_points DESC, player_code) <= 4
)
SELECT *, sum(week_points) OVER (PARTITION BY event)::BIGINT AS team_points FROM chosen
