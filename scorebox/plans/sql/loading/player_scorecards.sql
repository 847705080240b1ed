SELECT * FROM built_scorecards
