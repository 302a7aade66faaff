WITH ranked AS (
    SELECT league_id, league_entry, gameweek_no, total,
           rank() OVER (PARTITION BY gameweek_no ORDER BY total DESC) AS overall_rank,
           count(*) OVER (PARTITION BY gameweek_no) AS field_size
    FROM {{gameweek_standings}}
    WHERE total IS NOT NULL
)
SELECT later.*, earlier.overall_rank - later.overall_rank AS places_gained
FROM ranked later
LEFT JOIN ranked earlier
  ON earlier.league_id = later.league_id AND earlier.league_entry = later.league_entry
 AND earlier.gameweek_no = later.gameweek_no - 1
