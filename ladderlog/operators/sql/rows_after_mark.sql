WITH polls AS (
    SELECT * EXCLUDE (fetch_id, best_gw, progress) FROM {{snapshot_standings}}
    UNION ALL BY NAME
    SELECT * EXCLUDE (loaded_at) FROM standings_log
)
SELECT polls.*
FROM polls LEFT JOIN {{high_water_mark}} USING (league_id)
WHERE updated_at > coalesce(mark, to_timestamp(0))
