WITH standings AS {{gameweek_standings}},
grid AS (
    SELECT *, unnest((SELECT list(gameweek_no) FROM gameweek_deadlines)) AS gameweek_no
    FROM (SELECT DISTINCT league_id, league_entry FROM standings)
)
SELECT league_id, league_entry,
       list(rank ORDER BY gameweek_no) AS ranks, list(event_total ORDER BY gameweek_no) AS points
FROM grid LEFT JOIN standings USING (league_id, league_entry, gameweek_no)
GROUP BY league_id, league_entry
