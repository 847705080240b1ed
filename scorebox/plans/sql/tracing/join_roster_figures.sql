SELECT * EXCLUDE (fixed) FROM roster_figures WHERE NOT fixed
