WITH RECURSIVE memberships AS MATERIALIZED {{managed_teams}},
links AS MATERIALIZED (
    SELECT DISTINCT a.league_id AS one, b.league_id AS other
    FROM memberships a JOIN memberships b USING (manager)
), reached(league_id, other) AS (
    SELECT DISTINCT league_id, league_id FROM league_rosters
    UNION
    SELECT league_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT league_id, min(other) AS network_id, count(*) AS network_leagues
FROM reached
GROUP BY league_id
