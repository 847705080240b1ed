SELECT * FROM built_roster
