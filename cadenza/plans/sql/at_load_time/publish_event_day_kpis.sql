WITH items AS (
  SELECT strftime(metric_date, '%Y-%m-%d') AS metric_date, track_genre, listen_count, unique_listeners,
         total_listening_time_ms,
         CAST(CAST(avg_listening_time_per_user_ms AS VARCHAR) AS DECIMAL(38, 18)) AS avg_listening_time_per_user_ms
  FROM event_day_metrics WHERE track_genre IS NOT NULL AND track_genre <> '')
SELECT s.metric_date, s.track_genre, s.listen_count, s.unique_listeners, s.total_listening_time_ms,
       s.avg_listening_time_per_user_ms, s.loaded_at
FROM served_genre_metrics s
WHERE NOT EXISTS (SELECT 1 FROM items i WHERE i.metric_date = s.metric_date AND i.track_genre = s.track_genre)
UNION ALL
SELECT *, TIMESTAMPTZ '{loaded_at}' FROM items
