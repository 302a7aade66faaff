WITH polls AS (
    SELECT *
    FROM standings_log
    WHERE league_entry IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league_id, league_entry, updated_at
                               ORDER BY total DESC, event_total, last_rank, rank, rank_sort) = 1
), runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY league_id, league_entry ORDER BY updated_at)
           - row_number() OVER (PARTITION BY league_id, league_entry, event_total, last_rank, rank,
                                             rank_sort, total ORDER BY updated_at) AS run
    FROM polls
)
SELECT league_id, league_entry, min(updated_at) AS first_seen, max(updated_at) AS last_seen,
       count(*) AS polls, event_total, last_rank, rank, rank_sort, total
FROM runs
GROUP BY league_id, league_entry, run, event_total, last_rank, rank, rank_sort, total
