"""Data quality checks for the log, the gameweek table, calendars and payloads."""
