WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY league_id
                                 ORDER BY updated_at, rank_sort, league_entry) AS position
    FROM {{gameweek_standings}}
)
SELECT league_id, position,
       row_number() OVER (PARTITION BY league_id
                          ORDER BY updated_at DESC, rank, position) AS display_position,
       event_total, last_rank, rank, rank_sort, total, entry_name, player_name, updated_at,
       best_gw, progress, gameweek
FROM numbered
