SELECT * FROM fixed_delivery
