SELECT COALESCE(s.metric_date, c.metric_date) AS metric_date,
       COALESCE(s.track_genre, c.track_genre) AS track_genre,
       CASE WHEN s.metric_date IS NULL THEN 'not_served'
            WHEN c.metric_date IS NULL THEN 'not_computed'
            ELSE 'different' END AS state,
       s.listen_count AS served_listen_count, c.listen_count AS computed_listen_count,
       s.unique_listeners AS served_unique_listeners, c.unique_listeners AS computed_unique_listeners
FROM served_genre_metrics s
FULL OUTER JOIN (SELECT strftime(metric_date, '%Y-%m-%d') AS metric_date, track_genre, listen_count,
                        unique_listeners, total_listening_time_ms FROM event_day_metrics) c
  ON s.metric_date = c.metric_date AND s.track_genre = c.track_genre
WHERE s.metric_date IS NULL OR c.metric_date IS NULL
   OR s.listen_count IS DISTINCT FROM c.listen_count
   OR s.unique_listeners IS DISTINCT FROM c.unique_listeners
   OR s.total_listening_time_ms IS DISTINCT FROM c.total_listening_time_ms
