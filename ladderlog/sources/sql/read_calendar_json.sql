WITH elements AS (
    SELECT calendar_id, unnest(json_extract(try_cast(payload AS JSON), '$.events[*]')) AS event
    FROM calendar_documents
), parsed AS (
    SELECT calendar_id,
           CASE WHEN json_type(event->'id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(event->>'id' AS BIGINT) END AS gameweek_no,
           CASE WHEN regexp_full_match(event->>'deadline_time',
                         '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN try_cast(event->>'deadline_time' AS TIMESTAMPTZ) END AS deadline_time
    FROM elements
), valid AS (
    SELECT calendar_id
    FROM parsed
    GROUP BY calendar_id
    HAVING count(DISTINCT gameweek_no) = count(*) AND count(deadline_time) = count(*)
)
SELECT calendar_id, gameweek_no, 'GW' || gameweek_no AS gameweek, deadline_time,
       lead(deadline_time) OVER in_time AS next_deadline_time,
       lead(deadline_time) OVER in_time - INTERVAL 1 SECOND AS end_time
FROM parsed JOIN valid USING (calendar_id)
WINDOW in_time AS (PARTITION BY calendar_id ORDER BY deadline_time, gameweek_no)
