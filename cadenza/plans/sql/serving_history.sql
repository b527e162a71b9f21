WITH versions AS (
  SELECT * FROM serving_writes QUALIFY row_number() OVER (
    PARTITION BY metric_date, track_genre, loaded_at
    ORDER BY listen_count DESC NULLS LAST, unique_listeners DESC NULLS LAST, total_listening_time_ms DESC NULLS LAST,
             avg_listening_time_per_user_ms DESC NULLS LAST) = 1)
SELECT metric_date, track_genre, CAST(row_number() OVER item AS INT) AS version, listen_count, unique_listeners,
       total_listening_time_ms, avg_listening_time_per_user_ms, loaded_at, lead(loaded_at) OVER item AS replaced_at
FROM versions WINDOW item AS (PARTITION BY metric_date, track_genre ORDER BY loaded_at)
