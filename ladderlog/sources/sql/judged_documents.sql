-- Every delivery with its verdict, and its two arrays as lists of JSON values.
WITH objects AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT'
                   THEN try_cast(payload AS JSON) END AS body
    FROM league_documents
), arrays AS (
    SELECT *,
           json_extract(body, '$.standings[*]') AS standings,
           json_extract(body, '$.league_entries[*]') AS entries
    FROM objects
), fields AS (
    SELECT *,
           flatten([[s->'event_total', s->'last_rank', s->'league_entry', s->'rank',
                     s->'rank_sort', s->'total'] FOR s IN standings])
               || [e->'id' FOR e IN entries] AS numbers,
           flatten([[e->'entry_name', e->'player_first_name', e->'player_last_name']
                    FOR e IN entries]) AS texts
    FROM arrays
)
SELECT fetch_id, league_id, fetched_at, standings, entries,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN body IS NULL THEN 'malformed'
            WHEN len(standings) = 0 OR len(entries) = 0 THEN 'missing_array'
            WHEN len([x FOR x IN standings || entries
                      IF json_type(x) IS DISTINCT FROM 'OBJECT']) > 0
              OR len([x FOR x IN texts IF json_type(x) NOT IN ('NULL', 'VARCHAR')]) > 0
              OR len([x FOR x IN numbers IF json_type(x) <> 'NULL' AND (
                      json_type(x) NOT IN ('BIGINT', 'UBIGINT')
                      OR try_cast(x::VARCHAR AS BIGINT) IS NULL)]) > 0 THEN 'bad_value'
            ELSE 'valid' END AS verdict
FROM fields
