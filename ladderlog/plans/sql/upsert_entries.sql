WITH candidates AS (
    SELECT *, true AS was_stored FROM league_rosters
    UNION ALL BY NAME
    SELECT *, false AS was_stored FROM {{flatten_entries}}
)
SELECT league_id, id AS league_entry, entry_name,
       concat(player_first_name, ' ', player_last_name) AS player_name, fetched_at,
       CASE WHEN was_stored THEN 'kept'
            WHEN bool_or(was_stored) OVER (PARTITION BY league_id, id) THEN 'updated'
            ELSE 'inserted' END AS change
FROM candidates
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY league_id, id
    ORDER BY fetched_at DESC, was_stored DESC, entry_name, player_first_name, player_last_name) = 1
