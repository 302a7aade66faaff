WITH bodies AS (
    SELECT fetch_id, fetched_at, try_cast(payload AS JSON) AS body
    FROM league_documents
    WHERE http_status = 200 AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
), objects AS (
    SELECT fetch_id, fetched_at, 'document' AS section, body AS object FROM bodies
    UNION ALL
    SELECT fetch_id, fetched_at, 'standings', unnest(json_extract(body, '$.standings[*]'))
    FROM bodies
    UNION ALL
    SELECT fetch_id, fetched_at, 'league_entries', unnest(json_extract(body, '$.league_entries[*]'))
    FROM bodies
), members AS (
    SELECT fetch_id, fetched_at, section,
           unnest(json_keys(object)) AS field, unnest(json_type(object, '$.*')) AS kind
    FROM objects
    WHERE json_type(object) = 'OBJECT'
)
SELECT section, field,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       count(DISTINCT fetch_id) AS documents,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM members
GROUP BY ALL
