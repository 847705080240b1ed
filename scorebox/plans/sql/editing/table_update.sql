SELECT * REPLACE (runs + extras AS total_runs) FROM db_delivery
