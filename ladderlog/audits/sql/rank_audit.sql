WITH teams AS (
    SELECT league_id, updated_at, league_entry, total, rank
    FROM standings_log
    WHERE league_entry IS NOT NULL AND total IS NOT NULL AND rank IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league_id, updated_at, league_entry
                               ORDER BY total DESC, rank) = 1
)
SELECT *,
       min(rank) OVER (PARTITION BY league_id, updated_at ORDER BY total
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_rank_below,
       rank() OVER (PARTITION BY league_id, updated_at ORDER BY total DESC) AS computed_rank
FROM teams
QUALIFY best_rank_below < rank
