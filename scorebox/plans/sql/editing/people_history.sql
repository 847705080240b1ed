WITH timeline AS (
    SELECT identifier, changed_at, name, deleted
    FROM people_changes
    QUALIFY row_number() OVER (PARTITION BY identifier, changed_at ORDER BY change_id DESC) = 1
    UNION ALL SELECT identifier, NULL, name, false FROM people
), turning_points AS (
    SELECT *
    FROM timeline
    WINDOW person AS (PARTITION BY identifier ORDER BY changed_at NULLS FIRST)
    QUALIFY deleted
         OR lag(deleted, 1, true) OVER person
         OR name IS DISTINCT FROM lag(name) OVER person
)
SELECT
    identifier,
    CAST(count(*) FILTER (NOT deleted) OVER person AS INT) AS version,
    name,
    changed_at AS valid_from,
    lead(changed_at) OVER person AS valid_to
FROM turning_points
WINDOW person AS (PARTITION BY identifier ORDER BY changed_at NULLS FIRST)
QUALIFY NOT deleted
