WITH this_season AS (
    SELECT league_id, league_entry, count(*) AS n, avg(event_total) AS mean_points,
           first(rank ORDER BY gameweek_no DESC) AS final_rank
    FROM {{gameweek_standings}}
    GROUP BY league_id, league_entry
), past_season AS (
    SELECT league_id, league_entry, count(*) AS n, avg(event_total) AS mean_points,
           first(rank ORDER BY gameweek_no DESC) AS final_rank
    FROM {{import_season_archive}}
    GROUP BY league_id, league_entry
)
SELECT league_id, league_entry,
       CASE WHEN p.n IS NULL THEN 'new' WHEN t.n IS NULL THEN 'gone' ELSE 'both' END AS status,
       coalesce(t.n, 0) AS gameweeks, t.mean_points, t.final_rank,
       coalesce(p.n, 0) AS previous_gameweeks, p.mean_points AS previous_mean_points,
       p.final_rank AS previous_final_rank
FROM this_season t FULL JOIN past_season p USING (league_id, league_entry)
