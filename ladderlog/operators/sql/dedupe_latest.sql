SELECT * EXCLUDE (gameweek_no, gameweek, best_gw, progress), gameweek_no FROM {{gameweek_standings}}
