-- Columns are found from the rows, so the all-zero result for an empty table is not stated.
WITH exported AS (
    SELECT 'match' AS csv_name, to_json(t) AS line
    FROM (SELECT CAST(COLUMNS(* EXCLUDE (file_id)) AS VARCHAR) FROM built_match) t
    UNION ALL SELECT 'player', to_json(t) FROM people t
    UNION ALL SELECT 'player_match', to_json(t) FROM built_scorecards t
    UNION ALL SELECT 'delivery', to_json(t) FROM built_delivery t
    UNION ALL SELECT 'wicket', to_json(t) FROM built_wickets t
    UNION ALL SELECT 'extra', to_json(t) FROM built_extras t
    UNION ALL SELECT 'fielder_wicket', to_json(t) FROM built_fielders t
), fields AS (
    SELECT
        csv_name,
        unnest(json_keys(line)) AS column_name,
        CAST(generate_subscripts(json_keys(line), 1) AS INT) AS column_position,
        unnest(json_extract_string(line, '$.*')) AS field
    FROM exported
)
SELECT
    csv_name, column_name, column_position,
    count(*) AS row_count,
    count(nullif(field, '')) AS filled_count,
    CAST(coalesce(sum(length(field)), 0) AS BIGINT) AS total_length
FROM fields
GROUP BY ALL
