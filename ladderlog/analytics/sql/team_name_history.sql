WITH polls AS (
    SELECT league_id, league_entry, updated_at, min(entry_name) AS entry_name
    FROM standings_log
    WHERE league_entry IS NOT NULL AND entry_name IS NOT NULL
    GROUP BY ALL
), renames AS (
    SELECT * FROM polls
    QUALIFY entry_name IS DISTINCT FROM
            lag(entry_name) OVER (PARTITION BY league_id, league_entry ORDER BY updated_at)
)
SELECT league_id, league_entry, row_number() OVER in_time AS version, entry_name,
       updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to
FROM renames
WINDOW in_time AS (PARTITION BY league_id, league_entry ORDER BY updated_at)
