-- Each report's non-null counts under its headers, turned into one row per header.
WITH counts AS (
    SELECT 'last_update' AS report,
           MAP {'league_id': count(league_id), 'last_update': count(last_update)} AS filled,
           count(*) AS report_rows
    FROM {{last_update}}
    UNION ALL
    SELECT 'team_summary',
           MAP {'league_id': count(league_id), 'position': count(position),
                'Team': count(entry_name), 'Manager': count(player_name),
                '🟢⬆️': count(total_green), '🔴⬇️': count(total_red),
                'Progress Points': count(progress_points), 'best_points': count(best_points)},
           count(*)
    FROM {{team_summary}}
    UNION ALL
    SELECT 'latest_standings',
           MAP {'league_id': count(league_id), 'position': count(position),
                'GW Points': count(event_total), 'Last GW Rank': count(last_rank),
                'Rank': count(rank), 'Rank Sort': count(rank_sort), 'Total Points': count(total),
                'Team': count(entry_name), 'Manager': count(player_name),
                'Best GW': count(best_gw), 'progress': count(progress)},
           count(*)
    FROM {{latest_standings}}
    UNION ALL
    SELECT 'standings_history',
           MAP {'league_id': count(league_id), 'position': count(position),
                'GW Points': count(event_total), 'Last GW Rank': count(last_rank),
                'Rank': count(rank), 'Rank Sort': count(rank_sort), 'Total Points': count(total),
                'Team': count(entry_name), 'Manager': count(player_name),
                'update': count(updated_at), 'Best GW': count(best_gw),
                'progress': count(progress), 'gameweek': count(gameweek)},
           count(*)
    FROM {{standings_history}}
)
SELECT report, generate_subscripts(map_keys(filled), 1) AS column_no,
       unnest(map_keys(filled)) AS header, report_rows, unnest(map_values(filled)) AS filled_rows
FROM counts
