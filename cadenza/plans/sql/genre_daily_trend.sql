SELECT c.metric_date, c.track_genre, c.listen_count, c.unique_listeners,
       COALESCE(p.listen_count, 0) AS previous_day_listen_count,
       c.listen_count - COALESCE(p.listen_count, 0) AS listen_count_change
FROM event_day_metrics c
LEFT JOIN event_day_metrics p ON p.track_genre = c.track_genre AND p.metric_date = c.metric_date - 1
