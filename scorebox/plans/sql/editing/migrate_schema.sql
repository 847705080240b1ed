SELECT season, match_number, team_batting, "over", number, batter, bowler, non_striker, extras,
       runs AS bat_runs, total_runs, wickets, 'unchecked' AS status, NULL::BIGINT AS fix_id
FROM db_delivery
UNION ALL
SELECT season, match_number, team_batting, "over", number, batter, bowler, non_striker, extras,
       runs, total_runs, wickets, CASE WHEN NOT deleted THEN 'unchecked' END, fix_id
FROM delivery_fixes
