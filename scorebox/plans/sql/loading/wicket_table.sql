SELECT * FROM built_wickets
