WITH compared AS (
    SELECT *, dense_rank() OVER (PARTITION BY league_id ORDER BY gameweek_no) AS step,
           total - max(total) OVER (
               PARTITION BY league_id, gameweek_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
           ) AS margin
    FROM {{gameweek_standings}}
    WHERE total IS NOT NULL
), leaders AS (
    SELECT *, step - row_number() OVER (PARTITION BY league_id, league_entry ORDER BY step) AS spell
    FROM compared
    WHERE margin IS NULL OR margin >= 0
)
SELECT league_id, league_entry,
       min(gameweek_no) AS first_gameweek_no, max(gameweek_no) AS last_gameweek_no,
       count(*) AS gameweeks, max(margin) AS biggest_lead
FROM leaders
GROUP BY league_id, league_entry, spell
