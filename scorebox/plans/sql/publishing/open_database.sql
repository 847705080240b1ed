-- Columns are found from the rows, so the all-zero result for an empty table is not stated.
WITH lines AS (
    SELECT
        CASE table_name
            WHEN 'db_roster' THEN 'player_match'
            WHEN 'db_fielders' THEN 'fielder_wickets'
            ELSE table_name[4:]
        END AS table_name,
        whole
    FROM stored_rows
    UNION ALL SELECT 'player', to_json(t) FROM people t
), fields AS (
    SELECT
        table_name,
        unnest(json_keys(whole)) AS column_name,
        CAST(generate_subscripts(json_keys(whole), 1) AS INT) AS column_position,
        unnest(json_type(whole, '$.*')) AS field_type
    FROM lines
)
SELECT
    table_name, column_name, column_position,
    count(*) AS row_count, count(*) FILTER (field_type = 'NULL') AS null_count
FROM fields
GROUP BY ALL
