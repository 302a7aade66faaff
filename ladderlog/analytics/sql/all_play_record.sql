WITH meetings AS (
    SELECT league_id, league_entry,
           rank() OVER (PARTITION BY league_id, gameweek_no ORDER BY event_total) - 1 AS won,
           count(*) OVER (PARTITION BY league_id, gameweek_no, event_total) - 1 AS drawn,
           rank() OVER (PARTITION BY league_id, gameweek_no ORDER BY event_total DESC) - 1 AS lost
    FROM {{scored_gameweeks}}
)
SELECT league_id, league_entry, count(*) AS gameweeks,
       sum(won)::BIGINT AS wins, sum(drawn)::BIGINT AS draws, sum(lost)::BIGINT AS losses,
       (wins + draws / 2) / nullif(wins + draws + losses, 0) AS win_share
FROM meetings
GROUP BY league_id, league_entry
