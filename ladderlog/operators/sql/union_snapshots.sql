SELECT * FROM {{flag_best}}
UNION ALL BY NAME
SELECT * FROM {{backfill_standings}}
UNION ALL BY NAME
SELECT * FROM {{snapshot_standings}}
