SELECT * FROM event_day_metrics
