SELECT track_genre, user_id, count(*) AS plays, CAST(sum(duration_ms) AS BIGINT) AS listening_time_ms
FROM validated GROUP BY ALL
