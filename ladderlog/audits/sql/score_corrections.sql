WITH polls AS (
    SELECT league_id, league_entry, updated_at, gameweek_no, max(event_total) AS event_total
    FROM {{join_calendar}}
    WHERE league_entry IS NOT NULL AND event_total IS NOT NULL AND gameweek_no IS NOT NULL
    GROUP BY ALL
)
SELECT league_id, league_entry, updated_at, gameweek_no,
       lag(updated_at) OVER in_time AS previous_at, event_total,
       lag(event_total) OVER in_time - event_total AS points_lost
FROM polls
WINDOW in_time AS (PARTITION BY league_id, league_entry, gameweek_no ORDER BY updated_at)
QUALIFY points_lost > 0
