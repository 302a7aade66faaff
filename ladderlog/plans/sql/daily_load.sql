WITH loaded AS MATERIALIZED (
    SELECT * FROM standings_log
    UNION ALL BY NAME
    SELECT * EXCLUDE (best_gw, progress) FROM {{backfill_standings}}
    WHERE league_id IN (SELECT league_id FROM {{has_initial_data}} WHERE NOT has_initial_data)
    UNION ALL BY NAME
    SELECT * EXCLUDE (best_gw, progress) FROM {{snapshot_standings}}
)
SELECT * FROM (
    WITH standings_log AS (SELECT * FROM loaded), gameweek_deadlines AS {{newest_calendar}}
    SELECT * FROM {{gameweek_standings}}
)
