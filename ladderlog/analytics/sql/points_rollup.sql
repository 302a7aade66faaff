WITH scores AS (
    SELECT league_id, league_entry, event_total,
           count(DISTINCT league_entry) OVER (PARTITION BY league_id) AS size,
           CASE WHEN size <= 4 THEN '1-4' WHEN size <= 8 THEN '5-8'
                WHEN size <= 16 THEN '9-16' ELSE '17+' END AS band,
           strftime(deadline_time AT TIME ZONE 'UTC', '%Y-%m') AS deadline_month
    FROM {{scored_gameweeks}} JOIN gameweek_deadlines USING (gameweek_no)
)
SELECT coalesce(band, 'all') AS size_band, coalesce(deadline_month, 'all') AS month,
       count(DISTINCT league_id) AS leagues, count(DISTINCT (league_id, league_entry)) AS teams,
       count(*) AS scores, sum(event_total)::BIGINT AS points, avg(event_total) AS mean_points
FROM scores
GROUP BY CUBE (band, deadline_month)
HAVING count(*) > 0
