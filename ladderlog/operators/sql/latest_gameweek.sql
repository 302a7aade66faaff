SELECT league_id, max(gameweek_no) AS gameweek_no, arg_max(gameweek, gameweek_no) AS gameweek
FROM {{gameweek_standings}}
GROUP BY league_id
