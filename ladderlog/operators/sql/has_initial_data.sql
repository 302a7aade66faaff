WITH leagues AS (
    SELECT league_id FROM standings_log
    UNION SELECT league_id FROM league_documents
    UNION SELECT league_id FROM backfill_records
)
SELECT league_id,
       coalesce(bool_or(updated_at <= TIMESTAMPTZ '2025-08-31 00:00:00+00'), false)
           AS has_initial_data,
       min(updated_at) AS first_update
FROM leagues LEFT JOIN standings_log USING (league_id)
GROUP BY league_id
