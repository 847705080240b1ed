SELECT * FROM built_fielders
