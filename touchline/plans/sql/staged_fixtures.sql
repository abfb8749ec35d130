SELECT * FROM {{feeds/fixture_rows}}
