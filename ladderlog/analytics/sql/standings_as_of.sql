WITH months AS (
    SELECT (TIMESTAMP '2025-09-01' + INTERVAL (n) MONTH) AT TIME ZONE 'UTC' AS as_of
    FROM range(10) AS months(n)
)
SELECT as_of, league_id, league_entry, updated_at, total, rank
FROM months JOIN standings_log ON updated_at <= as_of AND loaded_at <= as_of
WHERE league_entry IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY as_of, league_id, league_entry
                           ORDER BY updated_at DESC, total DESC, rank) = 1
