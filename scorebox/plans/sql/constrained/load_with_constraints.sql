WITH judged_balls AS (
    SELECT DISTINCT
        *, json_array(season, match_number, team_batting, "over", number) AS ball_key,
        concat_ws(
            ', ',
            if(total_runs <> runs + extras, 'adds_up', NULL),
            if(json_array(season, match_number) IN (SELECT game FROM matches), NULL, 'of_match')
        ) AS broken
    FROM db_delivery
),
kept_balls AS (SELECT ball_key FROM judged_balls WHERE broken = ''),
kept_wickets AS (SELECT ball_key FROM wicket_rows SEMI JOIN kept_balls USING (ball_key))
SELECT
    'delivery' AS table_name, season, match_number, team_batting, "over", number,
    broken AS broken_constraints
FROM judged_balls
WHERE broken <> ''
UNION ALL
SELECT 'player_match', season, match_number, NULL, NULL, NULL, 'of_match'
FROM roster ANTI JOIN matches USING (game)
UNION ALL
SELECT 'extras', season, match_number, team_batting, "over", number, 'of_ball'
FROM extras_rows ANTI JOIN kept_balls USING (ball_key)
UNION ALL
SELECT 'wickets', season, match_number, team_batting, "over", number, 'of_ball'
FROM wicket_rows ANTI JOIN kept_balls USING (ball_key)
UNION ALL
SELECT 'fielder_wickets', season, match_number, team_batting, "over", number, 'of_wicket'
FROM fielder_rows ANTI JOIN kept_wickets USING (ball_key)
