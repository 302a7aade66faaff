SELECT league_id, league_entry, event_total, nullif(last_rank, -1) AS last_rank, rank, rank_sort,
       total, as_of::TIMESTAMP AT TIME ZONE 'UTC' AS updated_at
FROM backfill_records
