WITH RECURSIVE pointers AS (
    SELECT identifier, merged_into
    FROM people_changes
    QUALIFY merged_into IS NOT NULL AND row_number() OVER (
        PARTITION BY identifier ORDER BY changed_at DESC, change_id DESC
    ) = 1
), walks AS (
    SELECT identifier, merged_into AS reached, [identifier] AS visited FROM pointers
    UNION ALL
    SELECT w.identifier, p.merged_into, list_append(w.visited, w.reached)
    FROM walks w JOIN pointers p ON p.identifier = w.reached
    WHERE NOT list_contains(w.visited, w.reached)
), ends AS (
    SELECT identifier, reached AS surviving_id, CAST(len(visited) AS INT) AS hops
    FROM walks
    WHERE reached NOT IN (SELECT identifier FROM pointers)
), uses AS (
    SELECT identifier, count(DISTINCT ball_key) AS deliveries
    FROM (SELECT ball_key, unnest([batter, bowler, non_striker]) AS identifier FROM balls)
    GROUP BY identifier
)
SELECT identifier, surviving_id, hops, hops IS NULL AS looped, coalesce(deliveries, 0) AS deliveries
FROM pointers LEFT JOIN ends USING (identifier) LEFT JOIN uses USING (identifier)
