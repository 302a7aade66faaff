WITH centred AS (
    SELECT league_id, league_entry, gameweek_no, event_total,
           median(event_total::DOUBLE) OVER (PARTITION BY gameweek_no) AS median_points
    FROM {{scored_gameweeks}}
)
SELECT *, median(abs(event_total - median_points)) OVER (PARTITION BY gameweek_no) AS mad
FROM centred
QUALIFY mad > 0 AND abs(event_total - median_points) > 6 * mad
