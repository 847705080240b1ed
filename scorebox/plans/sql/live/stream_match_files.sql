SELECT * FROM built_contents
