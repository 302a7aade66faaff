SELECT s.fetch_id, s.league_id, league_entry, event_total, last_rank, rank, rank_sort, total,
       entry_name,
       CASE WHEN id IS NOT NULL THEN concat(player_first_name, ' ', player_last_name) END
           AS player_name,
       updated_at,
       CASE WHEN event_total = top_score THEN 'best' ELSE '' END AS best_gw,
       CASE WHEN rank < last_rank THEN 'green' WHEN rank > last_rank THEN 'red' ELSE '' END
           AS progress
FROM {{flatten_standings}} s
LEFT JOIN {{flatten_entries}} e ON e.fetch_id = s.fetch_id AND e.id = s.league_entry
