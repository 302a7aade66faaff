WITH standings_log AS {{read_backfill}}
SELECT b.league_id, league_entry, event_total, last_rank, rank, rank_sort, total, entry_name,
       CASE WHEN id IS NOT NULL THEN concat(player_first_name, ' ', player_last_name) END
           AS player_name,
       updated_at, best_gw, progress
FROM {{flag_best}} b
LEFT JOIN league_rosters r ON r.league_id = b.league_id AND r.id = b.league_entry
