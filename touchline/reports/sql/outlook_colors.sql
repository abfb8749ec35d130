-- with: reports/fixture_outlook
WITH shaded AS (
    SELECT *, [
        format('rgb(255.0, {0}, {0})', level::VARCHAR)
        FOR level IN [
            (2550000 - 4375 * (CASE WHEN value < 1 THEN 100 WHEN value > 5 THEN 500
                                    ELSE round(100 * value) END - 100)) / 10000
            FOR value IN [difficulty, avg_diff_next_3_weeks, avg_diff_next_5_weeks]]] AS colors
    FROM fixture_outlook
)
SELECT * EXCLUDE (colors), 'rgb(255, 255, 255)' AS club_color, colors[1] AS difficulty_color,
       colors[2] AS next_3_color, colors[3] AS next_5_color
FROM shaded
