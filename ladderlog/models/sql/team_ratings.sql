WITH RECURSIVE results AS MATERIALIZED (
    SELECT league_id, league_entry, dense_rank() OVER (ORDER BY gameweek_no) AS step,
           nullif(count(*) OVER field - 1, 0) AS opponents,
           (rank() OVER by_score + count(*) OVER by_score - 2) / 2 / opponents AS share
    FROM {{scored_gameweeks}}
    WINDOW field AS (PARTITION BY league_id, gameweek_no),
           by_score AS (PARTITION BY league_id, gameweek_no ORDER BY event_total)
), ratings AS (
    SELECT DISTINCT league_id, league_entry, 0 AS step, 1500::DOUBLE AS rating, false AS rated
    FROM results
    UNION ALL
    SELECT league_id, league_entry, next_step,
           rating + coalesce(32 * (share - 1 / (1 + 10 ** ((opposition - rating) / 400))), 0),
           share IS NOT NULL
    FROM (
        SELECT ratings.*, ratings.step + 1 AS next_step, share,
               (sum(rating) FILTER (share IS NOT NULL) OVER (PARTITION BY ratings.league_id)
                - rating) / opponents AS opposition
        FROM ratings
        LEFT JOIN results r ON r.league_id = ratings.league_id
                           AND r.league_entry = ratings.league_entry AND r.step = ratings.step + 1
        WHERE ratings.step < (SELECT max(step) FROM results)
    )
)
SELECT league_id, league_entry, arg_max(rating, step) AS rating, max(rating) AS peak_rating,
       count(*) FILTER (rated) AS rated_gameweeks
FROM ratings
GROUP BY league_id, league_entry
