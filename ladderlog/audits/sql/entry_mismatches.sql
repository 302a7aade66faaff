WITH fetches AS (
    SELECT DISTINCT fetch_id, league_id,
           [(s->>'league_entry')::BIGINT FOR s IN standings] AS standing_ids,
           [(e->>'id')::BIGINT FOR e IN entries] AS entry_ids
    FROM {{judged_documents}}
    WHERE verdict = 'valid'
), teams AS (
    SELECT fetch_id, league_id, league_entry,
           len([id FOR id IN standing_ids IF id = league_entry]) AS standings,
           len([id FOR id IN entry_ids IF id = league_entry]) AS entries
    FROM (SELECT *, unnest(list_distinct(standing_ids || entry_ids)) AS league_entry FROM fetches)
)
SELECT * FROM teams WHERE standings <> 1 OR entries <> 1
