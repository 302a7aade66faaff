-- Two different names are one edit apart if they share the text before and after that edit.
WITH managers AS (
    SELECT manager, count(DISTINCT league_id) AS leagues FROM {{managed_teams}} GROUP BY manager
), cuts AS (
    SELECT manager, leagues, left(manager, n) AS head,
           unnest([substr(manager, n + 1), substr(manager, n + 2)]) AS tail
    FROM (SELECT *, unnest(range(length(manager) + 1)) AS n FROM managers)
)
SELECT DISTINCT a.manager AS manager_a, b.manager AS manager_b,
       a.leagues AS leagues_a, b.leagues AS leagues_b
FROM cuts a JOIN cuts b USING (head, tail)
WHERE a.manager < b.manager
