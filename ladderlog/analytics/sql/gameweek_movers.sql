SELECT league_id, gameweek_no, count(*) AS teams,
       count(*) FILTER (climb > 0) AS climbers, count(*) FILTER (climb < 0) AS fallers,
       first(league_entry ORDER BY climb DESC, league_entry) FILTER (climb > 0) AS top_climber,
       max(climb) FILTER (climb > 0) AS places_up,
       first(league_entry ORDER BY climb, league_entry) FILTER (climb < 0) AS top_faller,
       -min(climb) FILTER (climb < 0) AS places_down
FROM (SELECT *, last_rank - rank AS climb FROM {{gameweek_standings}})
GROUP BY league_id, gameweek_no
