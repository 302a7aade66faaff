WITH recorded AS (SELECT DISTINCT league_id, gameweek_no FROM {{gameweek_standings}}),
expected AS (
    SELECT gameweek_no, row_number() OVER (ORDER BY gameweek_no) AS place,
           count(*) OVER () AS places
    FROM gameweek_deadlines
    WHERE gameweek_no <= (SELECT max(gameweek_no) FROM recorded)
), due AS (
    SELECT league_id, unnest((SELECT list(expected) FROM expected), recursive := true)
    FROM (SELECT DISTINCT league_id FROM standings_log)
), missing AS (
    SELECT *, place - row_number() OVER (PARTITION BY league_id ORDER BY place) AS run
    FROM due ANTI JOIN recorded USING (league_id, gameweek_no)
)
SELECT league_id, min(gameweek_no) AS first_gameweek_no, max(gameweek_no) AS last_gameweek_no,
       count(*) AS gameweeks,
       CASE WHEN count(*) = places THEN 'never' WHEN min(place) = 1 THEN 'leading'
            WHEN max(place) = places THEN 'trailing' ELSE 'inner' END AS kind
FROM missing
GROUP BY league_id, run, places
