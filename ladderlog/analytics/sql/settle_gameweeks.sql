WITH recorded AS (SELECT *, true AS is_recorded FROM {{gameweek_standings}}),
implied AS (
    SELECT league_id, league_entry, gameweek_no - 1 AS gameweek_no,
           total - event_total AS implied_total, last_rank AS implied_rank
    FROM recorded
    WHERE total - event_total IS NOT NULL AND last_rank IS NOT NULL
      AND recorded.gameweek_no - 1 IN (SELECT gameweek_no FROM gameweek_deadlines)
), settled AS (
    SELECT league_id, league_entry, gameweek_no, coalesce(implied_total, total) AS final_total,
           coalesce(implied_rank, rank) AS final_rank,
           CASE WHEN is_recorded IS NULL THEN 'recovered'
                WHEN implied_total IS NULL THEN 'provisional'
                WHEN implied_total = total AND implied_rank = rank THEN 'confirmed'
                ELSE 'corrected' END AS status
    FROM recorded FULL JOIN implied USING (league_id, league_entry, gameweek_no)
)
SELECT s.* EXCLUDE (status),
       s.final_total - CASE WHEN s.gameweek_no = 1 THEN 0 ELSE p.final_total END AS final_points,
       s.status
FROM settled s
LEFT JOIN settled p ON p.league_id = s.league_id AND p.league_entry = s.league_entry
                   AND p.gameweek_no = s.gameweek_no - 1
