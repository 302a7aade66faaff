SELECT * EXCLUDE (gameweek_no),
       CASE WHEN league_entry IS NOT NULL AND gameweek_no IS NOT NULL
             AND updated_at = max(updated_at) OVER team_gameweek
            THEN 'GW' || gameweek_no ELSE '' END AS gameweek
FROM {{join_calendar}}
WINDOW team_gameweek AS (PARTITION BY league_id, league_entry, gameweek_no)
