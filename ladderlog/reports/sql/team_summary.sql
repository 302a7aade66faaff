WITH teams AS (
    SELECT league_id, league_entry,
           arg_max(entry_name, updated_at) AS entry_name,
           arg_max(player_name, updated_at) AS player_name,
           count(*) FILTER (progress = 'green') AS total_green,
           count(*) FILTER (progress = 'red') AS total_red,
           2 * total_green - total_red AS progress_points,
           count(*) FILTER (best_gw = 'best') AS best_points
    FROM {{gameweek_standings}}
    GROUP BY league_id, league_entry
)
SELECT league_id, league_entry,
       row_number() OVER (PARTITION BY league_id ORDER BY progress_points DESC, total_green DESC,
                          total_red, best_points DESC, league_entry) AS position,
       entry_name, player_name, total_green, total_red, progress_points, best_points
FROM teams
