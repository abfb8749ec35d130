SELECT own.code AS player_code,
       row_number() OVER (
           PARTITION BY own.code ORDER BY other.total_points DESC, other.now_cost, other.code
       )::INT AS choice,
       other.code AS alternative_code,
       own.now_cost::BIGINT - other.now_cost AS saving,
       other.total_points::BIGINT - own.total_points AS extra_points
FROM player_current_status own JOIN player_current_status other USING (element_type)
WHERE other.now_cost > 0 AND other.now_cost < own.now_cost
  AND other.total_points >= own.total_points
QUALIFY choice <= 3
