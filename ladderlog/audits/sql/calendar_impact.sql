WITH starts AS MATERIALIZED (
    SELECT calendar_id, deadline_time, max(gameweek_no) AS fetched_no
    FROM {{read_calendar_json}}
    GROUP BY ALL
), polls AS (
    SELECT updated_at, gameweek_no AS current_no, count(*) AS n FROM {{join_calendar}} GROUP BY ALL
), compared AS (
    SELECT p.*, fetched_no
    FROM (SELECT *, unnest((SELECT list(DISTINCT calendar_id) FROM starts)) AS calendar_id
          FROM polls) p
    ASOF LEFT JOIN starts s ON s.calendar_id = p.calendar_id AND p.updated_at >= s.deadline_time
)
SELECT calendar_id,
       coalesce(sum(n) FILTER (current_no IS NOT DISTINCT FROM fetched_no), 0)::BIGINT AS same_rows,
       coalesce(sum(n) FILTER (current_no <> fetched_no), 0)::BIGINT AS moved_rows,
       coalesce(sum(n) FILTER (current_no IS NOT NULL AND fetched_no IS NULL), 0)::BIGINT
           AS lost_rows,
       coalesce(sum(n) FILTER (current_no IS NULL AND fetched_no IS NOT NULL), 0)::BIGINT
           AS gained_rows
FROM (SELECT DISTINCT calendar_id FROM starts) LEFT JOIN compared USING (calendar_id)
GROUP BY calendar_id
