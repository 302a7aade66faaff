SELECT * FROM {{label_latest}} WHERE gameweek <> ''
