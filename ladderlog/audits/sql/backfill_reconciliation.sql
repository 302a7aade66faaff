WITH typed AS (
    WITH standings_log AS (
        SELECT *, as_of::TIMESTAMP AT TIME ZONE 'UTC' AS updated_at FROM backfill_records
    )
    SELECT * FROM {{join_calendar}}
    WHERE league_entry IS NOT NULL AND gameweek_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league_id, league_entry, gameweek_no
                               ORDER BY as_of DESC, total DESC, event_total) = 1
)
SELECT league_id, league_entry, gameweek_no,
       typed.total AS typed_total, typed.event_total AS typed_event_total,
       logged.total AS logged_total, logged.event_total AS logged_event_total,
       CASE WHEN logged.updated_at IS NULL THEN 'not_logged'
            WHEN typed.total IS NOT DISTINCT FROM logged.total
             AND typed.event_total IS NOT DISTINCT FROM logged.event_total THEN 'equal'
            ELSE 'different' END AS status
FROM typed LEFT JOIN {{gameweek_standings}} logged USING (league_id, league_entry, gameweek_no)
