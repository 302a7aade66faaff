SELECT league_id, gameweek_no, count(*) AS teams,
       count(*) FILTER (updated_at < deadline_time + INTERVAL 48 HOUR) AS unfinished_teams,
       max(updated_at) AS last_poll
FROM {{gameweek_standings}} JOIN gameweek_deadlines USING (gameweek_no)
GROUP BY league_id, gameweek_no
HAVING unfinished_teams > 0
