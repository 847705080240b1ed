SELECT * EXCLUDE (copies), CAST(sum(copies) AS BIGINT) AS copies_added
FROM (
    SELECT
        * REPLACE (if(total_runs <> runs + extras, runs + extras, total_runs) AS total_runs),
        1 AS copies
    FROM fixed_delivery
    UNION ALL BY NAME
    SELECT DISTINCT *, -1 AS copies FROM db_delivery
)
GROUP BY ALL
HAVING copies_added <> 0
