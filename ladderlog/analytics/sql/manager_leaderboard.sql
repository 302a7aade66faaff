WITH managers AS (
    SELECT manager, count(*) AS teams, count(DISTINCT league_id) AS leagues,
           coalesce(sum(progress_points), 0)::BIGINT AS progress_points,
           coalesce(sum(best_points), 0)::BIGINT AS best_points
    FROM {{managed_teams}} LEFT JOIN {{team_summary}} USING (league_id, league_entry)
    WHERE league_entry IS NOT NULL
    GROUP BY manager
)
SELECT *, rank() OVER (ORDER BY progress_points DESC) AS place FROM managers
