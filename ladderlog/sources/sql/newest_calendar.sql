SELECT gameweek_no, deadline_time
FROM {{read_calendar_json}} JOIN calendar_documents USING (calendar_id)
QUALIFY rank() OVER (ORDER BY fetched_at DESC, calendar_id DESC) = 1
