WITH needed AS (SELECT DISTINCT league_id, updated_at, true AS needed FROM {{gameweek_standings}}),
judged AS (
    SELECT league_id, updated_at,
           needed IS NOT NULL
               OR updated_at >= max(updated_at) OVER () - INTERVAL (90 * 24) HOUR AS kept
    FROM standings_log LEFT JOIN needed USING (league_id, updated_at)
)
SELECT league_id,
       count(*) FILTER (kept) AS kept_rows,
       count(*) FILTER (NOT kept) AS deleted_rows,
       count(DISTINCT updated_at) FILTER (kept) AS kept_snapshots,
       min(updated_at) FILTER (kept) AS oldest_kept
FROM judged
GROUP BY league_id
