WITH timeline AS (
    SELECT identifier, changed_at, name, deleted
    FROM people_changes
    QUALIFY row_number() OVER (PARTITION BY identifier, changed_at ORDER BY change_id DESC) = 1
    UNION ALL SELECT identifier, TIMESTAMPTZ '-infinity', name, false FROM people
), marked AS (
    SELECT *, NOT deleted AND (
        lag(deleted, 1, true) OVER own OR name IS DISTINCT FROM lag(name) OVER own
    ) AS opens
    FROM timeline
    WINDOW own AS (PARTITION BY identifier ORDER BY changed_at)
), states AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY identifier ORDER BY changed_at) AS opened
    FROM marked
)
SELECT
    r.*, start_date,
    CASE WHEN NOT deleted THEN CAST(opened AS INT) END AS version,
    CASE WHEN NOT deleted THEN s.name END AS register_name
FROM built_roster r
JOIN built_match m ON (m.season, m.match_number) IS NOT DISTINCT FROM (r.season, r.match_number)
ASOF LEFT JOIN states s
  ON identifier = player_id AND timezone('UTC', CAST(start_date AS TIMESTAMP)) >= changed_at
