SELECT league_id, league_entry, count(*) AS gameweeks, avg(event_total) AS mean_points,
       median(event_total::DOUBLE) AS median_points, stddev_samp(event_total) AS stddev_points,
       max(event_total) AS high_points,
       first(gameweek_no ORDER BY event_total DESC, gameweek_no) AS high_gameweek_no,
       min(event_total) AS low_points,
       first(gameweek_no ORDER BY event_total, gameweek_no) AS low_gameweek_no
FROM {{scored_gameweeks}}
GROUP BY league_id, league_entry
