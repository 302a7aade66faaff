WITH RECURSIVE sweeps AS (
    SELECT league_id, league_entry, gameweek_no, event_total,
           0 AS sweep, NULL::DOUBLE AS strength, 0::DOUBLE AS effect
    FROM {{scored_gameweeks}}
    UNION ALL
    SELECT league_id, league_entry, gameweek_no, event_total,
           sweep + 1, new_strength, avg(event_total - new_strength) OVER (PARTITION BY gameweek_no)
    FROM (
        SELECT *, avg(event_total - effect) OVER (PARTITION BY league_id, league_entry)
                      AS new_strength
        FROM sweeps
        WHERE sweep < 10
    )
)
SELECT league_id, league_entry, count(*) AS gameweeks, avg(event_total) AS mean_points,
       max(strength) AS strength
FROM sweeps
WHERE sweep = 10
GROUP BY league_id, league_entry
