SELECT fetch_id, league_id, date_trunc('second', fetched_at) AS updated_at,
       max((s->>'event_total')::BIGINT) OVER (PARTITION BY fetch_id) AS top_score,
       (s->>'league_entry')::BIGINT AS league_entry,
       (s->>'event_total')::BIGINT AS event_total,
       (s->>'last_rank')::BIGINT AS last_rank,
       (s->>'rank')::BIGINT AS rank,
       (s->>'rank_sort')::BIGINT AS rank_sort,
       (s->>'total')::BIGINT AS total
FROM (SELECT *, unnest(standings) AS s FROM {{judged_documents}} WHERE verdict = 'valid')
