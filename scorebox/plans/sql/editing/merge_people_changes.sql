SELECT identifier, name, external_key, notes
FROM (SELECT * FROM people UNION ALL BY NAME SELECT * FROM people_changes)
QUALIFY deleted IS NOT TRUE AND row_number() OVER (
    PARTITION BY identifier ORDER BY changed_at DESC NULLS LAST, change_id DESC
) = 1
