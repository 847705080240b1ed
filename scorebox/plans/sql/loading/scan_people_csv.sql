SELECT
    nullif(identifier, '') AS identifier,
    nullif(name, '') AS name,
    nullif(external_key, '') AS external_key,
    nullif(notes, '') AS notes
FROM people
