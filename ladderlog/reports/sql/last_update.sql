SELECT league_id, max(updated_at) AS last_update
FROM standings_log
GROUP BY league_id
