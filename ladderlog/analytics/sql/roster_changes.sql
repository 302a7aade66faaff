WITH present AS (
    SELECT league_id, league_entry, gameweek_no,
           dense_rank() OVER (PARTITION BY league_id ORDER BY gameweek_no) AS step
    FROM {{gameweek_standings}}
), steps AS (SELECT DISTINCT league_id, step, gameweek_no FROM present),
now AS (SELECT league_id, league_entry, step FROM present),
before AS (SELECT league_id, league_entry, step + 1 AS step FROM present),
changes AS (
    SELECT *, 'joined' AS change FROM (FROM now EXCEPT FROM before)
    UNION ALL
    SELECT *, 'left' FROM (FROM before EXCEPT FROM now)
)
SELECT changes.league_id, league_entry, later.gameweek_no,
       earlier.gameweek_no AS previous_gameweek_no, change
FROM changes
JOIN steps later USING (league_id, step)
JOIN steps earlier ON earlier.league_id = changes.league_id AND earlier.step = changes.step - 1
