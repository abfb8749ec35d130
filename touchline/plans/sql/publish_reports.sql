SELECT 'value_for_money' AS report, count(*) AS row_count FROM {{reports/value_for_money}}
UNION ALL SELECT 'form_vs_season', count(*) FROM {{reports/form_vs_season}}
UNION ALL SELECT 'minutes_by_week', count(*) FROM {{reports/minutes_by_week}}
UNION ALL SELECT 'fixture_outlook', count(*) FROM {{reports/fixture_outlook}}
UNION ALL SELECT 'easiest_fixtures', count(*) FROM {{reports/easiest_fixtures}}
UNION ALL SELECT 'transfer_leaders', count(*) FROM {{reports/transfer_leaders}}
