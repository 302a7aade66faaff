SELECT league_id, updated_at, max(event_total) AS max_event_total,
       count(DISTINCT league_entry) AS teams,
       count(DISTINCT league_entry) FILTER (event_total = top_score) AS best_teams,
       min(league_entry) FILTER (event_total = top_score) AS first_best_entry
FROM (SELECT *, max(event_total) OVER (PARTITION BY league_id, updated_at) AS top_score
      FROM standings_log)
GROUP BY league_id, updated_at
