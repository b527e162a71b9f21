SELECT metric_date, track_genre, listen_count, unique_listeners, total_listening_time_ms,
       avg_listening_time_per_user_ms
FROM (SELECT *, row_number() OVER (
        PARTITION BY metric_date, track_genre
        ORDER BY listen_count DESC, unique_listeners DESC, total_listening_time_ms DESC,
                 avg_listening_time_per_user_ms DESC) AS rnk
      FROM (SELECT COALESCE(strftime(metric_date, '%Y-%m-%d'), '2026-04-20') AS metric_date, track_genre,
                   COALESCE(listen_count, 0) AS listen_count,
                   COALESCE(unique_listeners, 0) AS unique_listeners,
                   COALESCE(total_listening_time_ms, 0) AS total_listening_time_ms,
                   COALESCE(CAST(CAST(avg_listening_time_per_user_ms AS VARCHAR) AS DECIMAL(38, 18)),
                            CAST(0 AS DECIMAL(38, 18))) AS avg_listening_time_per_user_ms
            FROM pending_genre_metrics
            WHERE track_genre IS NOT NULL AND track_genre <> ''
              AND (avg_listening_time_per_user_ms IS NULL OR NOT isnan(avg_listening_time_per_user_ms))))
WHERE rnk = 1
