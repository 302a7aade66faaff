WITH fetches AS (SELECT DISTINCT * FROM {{judged_documents}} WHERE verdict = 'valid')
SELECT fetch_id, league_id, fetched_at,
       (e->>'id')::BIGINT AS id,
       e->>'entry_name' AS entry_name,
       e->>'player_first_name' AS player_first_name,
       e->>'player_last_name' AS player_last_name
FROM (SELECT *, unnest(entries) AS e FROM fetches)
