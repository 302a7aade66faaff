WITH form AS (
    SELECT league_id, league_entry, gameweek_no,
           count(*) OVER span AS form_gameweeks,
           (sum(event_total) OVER span)::BIGINT AS form_points,
           form_points / form_gameweeks AS form_mean
    FROM {{scored_gameweeks}}
    WINDOW span AS (PARTITION BY league_id, league_entry ORDER BY gameweek_no RANGE 4 PRECEDING)
)
SELECT *, rank() OVER (PARTITION BY league_id, gameweek_no ORDER BY form_mean DESC) AS form_rank
FROM form
