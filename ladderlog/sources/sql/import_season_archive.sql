WITH accepted AS (
    SELECT league_id, league_entry, try_cast(gameweek[3:] AS BIGINT) AS gameweek_no,
           event_total, last_rank, rank, rank_sort, total, entry_name, player_name,
           try_cast(update_text AS TIMESTAMPTZ) AS updated_at
    FROM season_archive
    WHERE league_entry IS NOT NULL
      AND regexp_full_match(gameweek, 'GW[0-9]{1,9}')
      AND regexp_full_match(update_text,
              '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d(:\d\d)?)')
)
SELECT *
FROM accepted
WHERE updated_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY league_id, league_entry, gameweek_no
    ORDER BY updated_at DESC, total DESC, event_total, last_rank, rank, rank_sort,
             entry_name, player_name) = 1
