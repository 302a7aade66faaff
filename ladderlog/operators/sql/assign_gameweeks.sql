WITH gameweek_deadlines AS {{newest_calendar}}
SELECT * FROM {{label_latest}}
