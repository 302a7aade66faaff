SELECT gameweek_no,
       row_number() OVER (PARTITION BY gameweek_no
                          ORDER BY event_total DESC, league_id, league_entry) AS position,
       league_id, league_entry, entry_name, player_name, event_total
FROM {{scored_gameweeks}}
QUALIFY position <= 10
