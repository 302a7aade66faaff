SELECT league_id, league_entry, event_total, last_rank, rank, rank_sort, total,
       entry_name, player_name,
       strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S+00:00') AS update_text
FROM standings_log
