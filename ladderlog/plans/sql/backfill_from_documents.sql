WITH listed AS MATERIALIZED (
    SELECT * FROM {{flatten_entries}}
    QUALIFY rank() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT *
FROM (WITH league_rosters AS (SELECT * FROM listed) SELECT * FROM {{backfill_standings}})
WHERE league_id IN (SELECT league_id FROM listed)
  AND league_id IN (SELECT league_id FROM {{has_initial_data}} WHERE NOT has_initial_data)
