SELECT * FROM built_extras
