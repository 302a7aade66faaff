WITH events AS (
    SELECT calendar_id, fetched_at, gameweek_no, deadline_time,
           dense_rank() OVER (ORDER BY fetched_at, calendar_id) AS version
    FROM {{read_calendar_json}} JOIN calendar_documents USING (calendar_id)
), pairs AS (
    SELECT *
    FROM (SELECT version + 1 AS version, gameweek_no, deadline_time AS old_deadline FROM events)
    FULL JOIN (SELECT version, gameweek_no, deadline_time AS new_deadline FROM events)
    USING (version, gameweek_no)
)
SELECT calendar_id, gameweek_no, fetched_at,
       CASE WHEN old_deadline IS NULL THEN 'added'
            WHEN new_deadline IS NULL THEN 'removed' ELSE 'moved' END AS change,
       old_deadline, new_deadline
FROM pairs JOIN (SELECT DISTINCT version, calendar_id, fetched_at FROM events) USING (version)
WHERE version > 1 AND old_deadline IS DISTINCT FROM new_deadline
