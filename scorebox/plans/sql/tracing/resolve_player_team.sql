SELECT * FROM built_people
