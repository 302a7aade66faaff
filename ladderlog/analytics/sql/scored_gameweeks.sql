SELECT * FROM {{gameweek_standings}} WHERE event_total IS NOT NULL
