WITH months AS (
    SELECT league_id, date_trunc('month', deadline_time AT TIME ZONE 'UTC')::DATE AS month,
           league_entry, sum(event_total)::BIGINT AS points, count(*) AS gameweeks
    FROM {{scored_gameweeks}} JOIN gameweek_deadlines USING (gameweek_no)
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY league_id, month, points) AS winners
FROM months
QUALIFY points = max(points) OVER (PARTITION BY league_id, month)
