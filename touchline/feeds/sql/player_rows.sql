-- with: feeds/sound_items
SELECT (item ->> 'code')::BIGINT AS code,
       (item ->> 'id')::BIGINT AS id,
       replace(item ->> 'first_name', '''', ' ') AS first_name,
       replace(item ->> 'second_name', '''', ' ') AS second_name,
       (item ->> 'team')::BIGINT AS team_id,
       (item ->> 'team_code')::BIGINT AS team_code,
       (item ->> 'chance_of_playing_next_round')::INT AS chance_of_playing_next_round,
       (item ->> 'chance_of_playing_this_round')::INT AS chance_of_playing_this_round,
       (item ->> 'element_type')::INT AS element_type,
       (item ->> 'ep_next')::DECIMAL(12, 4) AS ep_next,
       (item ->> 'ep_this')::DECIMAL(12, 4) AS ep_this,
       (item ->> 'form')::DECIMAL(12, 4) AS form,
       (item ->> 'now_cost')::INT AS now_cost,
       (item ->> 'points_per_game')::DECIMAL(12, 4) AS point_per_game,
       (item ->> 'total_points')::INT AS total_points,
       (item ->> 'transfers_in')::INT AS transfers_in,
       (item ->> 'transfers_in_event')::INT AS transfers_in_event,
       (item ->> 'transfers_out')::INT AS transfers_out,
       (item ->> 'transfers_out_event')::INT AS transfers_out_event,
       (item ->> 'value_form')::DECIMAL(12, 4) AS value_form,
       (item ->> 'value_season')::DECIMAL(12, 4) AS value_season,
       (item ->> 'minutes')::INT AS minute_play,
       (item ->> 'goals_scored')::INT AS gs,
       (item ->> 'assists')::INT AS a,
       (item ->> 'clean_sheets')::INT AS cs,
       (item ->> 'goals_conceded')::INT AS gc,
       (item ->> 'own_goals')::INT AS og,
       (item ->> 'penalties_saved')::INT AS ps,
       (item ->> 'penalties_missed')::INT AS pm,
       (item ->> 'yellow_cards')::INT AS yc,
       (item ->> 'red_cards')::INT AS rc,
       (item ->> 'saves')::INT AS s,
       (item ->> 'bonus')::INT AS bonus,
       (item ->> 'bps')::INT AS bps,
       (item ->> 'influence')::DECIMAL(12, 4) AS influence,
       (item ->> 'creativity')::DECIMAL(12, 4) AS creativity,
       (item ->> 'threat')::DECIMAL(12, 4) AS threat,
       (item ->> 'ict_index')::DECIMAL(12, 4) AS ict_index,
       pull_id, response_id, fetched_at
FROM sound_items WHERE feed = 'elements'
