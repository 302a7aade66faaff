SELECT log.*, gameweek_no
FROM standings_log log
ASOF LEFT JOIN (
    SELECT deadline_time, max(gameweek_no) AS gameweek_no FROM gameweek_deadlines GROUP BY ALL
) ON updated_at >= deadline_time
