SELECT DISTINCT fetch_id, league_id, fetched_at, verdict,
       CASE WHEN verdict = 'valid' THEN len(standings) END AS standings_count,
       CASE WHEN verdict = 'valid' THEN len(entries) END AS entries_count
FROM {{judged_documents}}
