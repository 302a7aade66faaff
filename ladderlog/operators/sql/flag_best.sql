SELECT *,
       CASE WHEN event_total = max(event_total) OVER (PARTITION BY league_id, updated_at)
            THEN 'best' ELSE '' END AS best_gw,
       CASE WHEN rank < last_rank THEN 'green' WHEN rank > last_rank THEN 'red' ELSE '' END
           AS progress
FROM standings_log
