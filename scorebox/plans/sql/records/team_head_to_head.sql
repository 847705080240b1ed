SELECT
    team_a, team_b,
    count(*) AS played,
    count(*) FILTER (victor = team_a) AS a_wins,
    count(*) FILTER (victor = team_b) AS b_wins,
    count(*) FILTER (victor IS NULL OR victor NOT IN (team_a, team_b)) AS undecided,
    max(start_date) AS last_played
FROM (
    SELECT *, least(batting_first, chasing) AS team_a, greatest(batting_first, chasing) AS team_b
    FROM matches
    WHERE batting_first <> chasing
)
GROUP BY team_a, team_b
