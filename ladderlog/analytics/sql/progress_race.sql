WITH race AS (
    SELECT league_id, league_entry, gameweek_no,
           count(*) FILTER (progress = 'green') OVER so_far AS total_green,
           count(*) FILTER (progress = 'red') OVER so_far AS total_red,
           2 * total_green - total_red AS progress_points,
           count(*) FILTER (best_gw = 'best') OVER so_far AS best_points
    FROM {{gameweek_standings}}
    WINDOW so_far AS (PARTITION BY league_id, league_entry ORDER BY gameweek_no)
)
SELECT *, row_number() OVER (
              PARTITION BY league_id, gameweek_no
              ORDER BY progress_points DESC, total_green DESC, best_points DESC, league_entry
          ) AS position
FROM race
