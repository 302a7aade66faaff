SELECT lower(trim(entry_name, ' ')) AS name, count(*) AS uses
FROM league_rosters
WHERE trim(entry_name, ' ') <> ''
GROUP BY name
QUALIFY uses * 500 >= sum(uses) OVER ()
