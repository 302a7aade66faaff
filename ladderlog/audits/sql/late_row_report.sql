WITH judged AS (
    SELECT *, updated_at <= max(updated_at) OVER (
               PARTITION BY league_id ORDER BY epoch_us(loaded_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS behind
    FROM standings_log
)
SELECT league_id, count(*) AS log_rows, count(*) FILTER (behind) AS behind_rows,
       min(updated_at) FILTER (behind) AS oldest_behind,
       floor(max(epoch_us(loaded_at) - epoch_us(updated_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM judged
GROUP BY league_id
