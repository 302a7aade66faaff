WITH events AS (
    SELECT *, year(min(deadline_time) OVER (PARTITION BY calendar_id) - INTERVAL 6 MONTH) AS season
    FROM {{read_calendar_json}} JOIN calendar_documents USING (calendar_id)
), deadlines AS (
    SELECT season, deadline_time, max(gameweek_no) AS gameweek_no
    FROM (
        SELECT * FROM events
        QUALIFY rank() OVER (PARTITION BY season ORDER BY fetched_at DESC, calendar_id DESC) = 1
    )
    GROUP BY ALL
), polls AS (
    SELECT *, year(updated_at - INTERVAL 6 MONTH) AS season
    FROM (
        SELECT * FROM standings_log
        UNION ALL BY NAME
        SELECT * EXCLUDE (gameweek), try_cast(update_text AS TIMESTAMPTZ) AS updated_at
        FROM season_archive
        WHERE regexp_full_match(update_text,
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d(:\d\d)?)')
    )
), flagged AS (WITH standings_log AS (SELECT * FROM polls) SELECT * FROM {{flag_best}})
SELECT p.season, league_id, league_entry, gameweek_no, 'GW' || gameweek_no AS gameweek, event_total,
       last_rank, rank, rank_sort, total, entry_name, player_name, updated_at, best_gw, progress
FROM flagged p ASOF JOIN deadlines d ON p.season = d.season AND updated_at >= deadline_time
WHERE league_entry IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY p.season, league_id, league_entry, gameweek_no
    ORDER BY updated_at DESC, total DESC, event_total, last_rank, rank, rank_sort,
             entry_name, player_name) = 1
