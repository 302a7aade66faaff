WITH standings AS (
    SELECT *, CASE WHEN gameweek_no = max(gameweek_no) OVER (PARTITION BY league_id) THEN total END
                  AS latest_total
    FROM {{gameweek_standings}}
)
SELECT league_id, max(gameweek_no) AS gameweek_no, count(latest_total) AS teams,
       max(latest_total) - list(latest_total ORDER BY latest_total DESC)[2] AS lead_points,
       stddev_pop(latest_total) AS total_stddev,
       avg((rank <> last_rank)::INT) AS mobility
FROM standings
GROUP BY league_id
