SELECT league_id, league_entry, gameweek_no, updated_at FROM {{gameweek_standings}}
