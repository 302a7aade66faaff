SELECT league_id, league_entry, entry_name, player_name FROM {{team_summary}}
