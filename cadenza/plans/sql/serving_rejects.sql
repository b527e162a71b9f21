SELECT *, CASE WHEN track_genre IS NULL THEN 'null_genre'
               WHEN track_genre = '' THEN 'empty_genre'
               ELSE 'nan_average' END AS reason
FROM (SELECT DISTINCT * FROM pending_genre_metrics)
WHERE track_genre IS NULL OR track_genre = '' OR isnan(avg_listening_time_per_user_ms)
