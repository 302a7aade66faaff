WITH runs AS (
    SELECT *, max(gameweek_no) OVER (PARTITION BY league_id) AS latest,
           gameweek_no - row_number() OVER (PARTITION BY league_id, league_entry, progress
                                            ORDER BY gameweek_no) AS run
    FROM {{gameweek_standings}}
)
SELECT league_id, league_entry,
       min(gameweek_no) AS first_gameweek_no, max(gameweek_no) AS last_gameweek_no,
       progress, count(*) AS gameweeks,
       arg_min(last_rank, gameweek_no) - arg_max(rank, gameweek_no) AS places_gained,
       max(gameweek_no) = latest AS ongoing
FROM runs
WHERE progress <> ''
GROUP BY league_id, league_entry, progress, run, latest
HAVING count(*) >= 2
