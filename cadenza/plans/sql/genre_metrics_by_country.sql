SELECT user_country, track_genre, count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
       CAST(sum(duration_ms) AS BIGINT) AS total_listening_time_ms
FROM validated GROUP BY 1, 2
