WITH standings AS {{gameweek_standings}},
teams AS (
    SELECT league_id, league_entry, min(gameweek_no) AS first_no,
           max(max(gameweek_no)) OVER (PARTITION BY league_id) AS last_no
    FROM standings
    GROUP BY league_id, league_entry
), grid AS (
    SELECT league_id, league_entry, gameweek_no
    FROM teams JOIN gameweek_deadlines ON gameweek_no BETWEEN first_no AND last_no
)
SELECT grid.*, s.gameweek_no AS source_gameweek_no, s.gameweek_no < grid.gameweek_no AS carried,
       CASE WHEN NOT carried THEN event_total END AS event_total, total, rank
FROM grid
ASOF JOIN standings s ON s.league_id = grid.league_id AND s.league_entry = grid.league_entry
                     AND grid.gameweek_no >= s.gameweek_no
