SELECT log.* EXCLUDE (entry_name, player_name), r.entry_name,
       CASE WHEN id IS NOT NULL THEN concat(player_first_name, ' ', player_last_name) END
           AS player_name
FROM standings_log log
LEFT JOIN league_rosters r ON r.league_id = log.league_id AND r.id = log.league_entry
