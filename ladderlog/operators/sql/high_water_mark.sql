SELECT league_id, coalesce(max(updated_at), to_timestamp(0)) AS mark
FROM (SELECT DISTINCT league_id FROM standings_log)
LEFT JOIN {{gameweek_standings}} USING (league_id)
GROUP BY league_id
