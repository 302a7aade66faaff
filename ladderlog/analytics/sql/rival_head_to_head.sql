WITH standings AS {{gameweek_standings}},
latest AS (
    SELECT * FROM standings QUALIFY gameweek_no = max(gameweek_no) OVER (PARTITION BY league_id)
), rivals AS (
    SELECT league_id, league_entry, lag(league_entry) OVER by_total AS rival_entry,
           lag(total) OVER by_total - total AS points_behind
    FROM latest
    WHERE total IS NOT NULL
    WINDOW by_total AS (PARTITION BY league_id ORDER BY total DESC, league_entry)
    QUALIFY rival_entry IS NOT NULL
)
SELECT rivals.*,
       count(*) FILTER (own.event_total > other.event_total) AS wins,
       count(*) FILTER (own.event_total = other.event_total) AS draws,
       count(*) FILTER (own.event_total < other.event_total) AS losses
FROM rivals
JOIN standings own USING (league_id, league_entry)
JOIN standings other ON other.league_id = rivals.league_id AND other.league_entry = rival_entry
                    AND other.gameweek_no = own.gameweek_no
GROUP BY ALL
