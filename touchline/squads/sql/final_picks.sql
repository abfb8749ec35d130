SELECT squad_id, event, slot, player_code FROM squad_picks
QUALIFY row_number() OVER (PARTITION BY squad_id, event, slot ORDER BY saved_at DESC) = 1
    AND player_code IS NOT NULL
