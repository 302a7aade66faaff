WITH versions AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM standings_log),
polls AS (
    SELECT league_id, league_entry, count(*) AS versions
    FROM versions
    GROUP BY league_id, league_entry, updated_at
), leagues AS (
    SELECT league_id, sum(versions)::BIGINT AS distinct_rows,
           count(league_entry) FILTER (versions > 1) AS conflicts
    FROM polls
    GROUP BY league_id
)
SELECT league_id, count(*) AS log_rows, count(*) - distinct_rows AS repeated_rows, conflicts,
       count(*) FILTER (league_entry IS NULL) AS no_team_rows,
       count(*) FILTER (entry_name IS NULL AND player_name IS NULL) AS unnamed_rows,
       count(*) FILTER (event_total IS NULL OR total IS NULL) AS no_score_rows,
       count(*) FILTER (updated_at < (SELECT min(deadline_time) FROM gameweek_deadlines))
           AS preseason_rows
FROM standings_log JOIN leagues USING (league_id)
GROUP BY league_id, distinct_rows, conflicts
