SELECT * FROM built_delivery
