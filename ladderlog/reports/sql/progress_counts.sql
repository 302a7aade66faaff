SELECT league_id, league_entry, total_green, total_red, best_points, progress_points
FROM {{team_summary}}
