WITH before AS {{gameweek_standings}},
after AS (
    WITH gameweek_deadlines AS {{newest_calendar}}
    SELECT * FROM {{gameweek_standings}}
)
SELECT league_id, league_entry, gameweek_no,
       CASE WHEN before.updated_at IS NULL THEN 'inserted'
            WHEN after.updated_at IS NULL THEN 'deleted' ELSE 'updated' END AS change,
       before.updated_at AS old_updated_at, after.updated_at AS new_updated_at,
       before.total AS old_total, after.total AS new_total
FROM before FULL JOIN after USING (league_id, league_entry, gameweek_no)
WHERE before.updated_at IS DISTINCT FROM after.updated_at
