-- Nulls sort last in either direction, which is DuckDB's default.
SELECT league_id, league_entry, gameweek_no, 'GW' || gameweek_no AS gameweek,
       event_total, last_rank, rank, rank_sort, total, entry_name, player_name, updated_at,
       CASE WHEN event_total = max(event_total) OVER (PARTITION BY league_id, updated_at)
            THEN 'best' ELSE '' END AS best_gw,
       CASE WHEN rank < last_rank THEN 'green' WHEN rank > last_rank THEN 'red' ELSE '' END
           AS progress
FROM {{join_calendar}}
QUALIFY league_entry IS NOT NULL AND gameweek_no IS NOT NULL AND row_number() OVER (
    PARTITION BY league_id, league_entry, gameweek_no
    ORDER BY updated_at DESC, total DESC, event_total, last_rank, rank, rank_sort,
             entry_name, player_name) = 1
