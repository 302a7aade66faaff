WITH standings AS {{gameweek_standings}}
SELECT later.league_id, later.league_entry, later.gameweek_no,
       later.total - later.event_total - earlier.total AS points_gap,
       later.last_rank - earlier.rank AS rank_gap
FROM standings later
JOIN standings earlier
  ON earlier.league_id = later.league_id AND earlier.league_entry = later.league_entry
 AND earlier.gameweek_no = later.gameweek_no - 1
WHERE points_gap <> 0 OR rank_gap <> 0
