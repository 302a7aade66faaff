WITH in_gameweek AS (SELECT * EXCLUDE (gameweek_no) FROM {{join_calendar}} WHERE gameweek_no = 19)
SELECT * FROM (
    WITH standings_log AS (SELECT * FROM in_gameweek)
    SELECT * FROM {{latest_standings}}
)
