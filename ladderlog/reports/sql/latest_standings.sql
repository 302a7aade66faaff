WITH latest AS (
    SELECT * FROM {{gameweek_standings}}
    QUALIFY gameweek_no = max(gameweek_no) OVER (PARTITION BY league_id)
)
SELECT league_id,
       row_number() OVER (PARTITION BY league_id ORDER BY rank_sort, league_entry) AS position,
       gameweek, event_total, last_rank, rank, rank_sort, total, entry_name, player_name, best_gw,
       CASE progress WHEN 'green' THEN '🟢⬆️' WHEN 'red' THEN '🔴⬇️' ELSE '➖' END AS progress
FROM latest
