-- Shared CTEs: the validation rules over streams, users and songs.
users_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id
    ORDER BY (user_name IS NULL OR user_age IS NULL), user_name NULLS LAST, user_age NULLS LAST,
             user_country NULLS LAST, created_at NULLS LAST) AS rn
  FROM users),
users_dedup AS (SELECT user_id, user_name, user_age, user_country, created_at FROM users_ranked WHERE rn = 1),
clean_users AS (SELECT * FROM users_dedup WHERE user_id IS NOT NULL AND user_name IS NOT NULL AND user_age IS NOT NULL),
bad_users AS (SELECT * FROM users_dedup WHERE user_id IS NULL OR user_name IS NULL OR user_age IS NULL),
songs_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY track_id
    ORDER BY (track_genre IS NULL OR duration_ms IS NULL), track_name NULLS LAST, track_genre NULLS LAST,
             duration_ms NULLS LAST) AS rn
  FROM songs),
songs_dedup AS (SELECT track_id, track_name, track_genre, duration_ms FROM songs_ranked WHERE rn = 1),
clean_songs AS (SELECT * FROM songs_dedup WHERE track_id IS NOT NULL AND track_genre IS NOT NULL AND duration_ms IS NOT NULL),
bad_songs AS (SELECT * FROM songs_dedup WHERE track_id IS NULL OR track_genre IS NULL OR duration_ms IS NULL),
plays_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, track_id, listen_time
    ORDER BY arrived_at, source_file, year, month, day) AS rn
  FROM streams),
plays_dedup AS (
  SELECT user_id, track_id, listen_time, year, month, day, source_file, arrived_at FROM plays_ranked WHERE rn = 1),
present_plays AS (
  SELECT * FROM plays_dedup WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listen_time IS NOT NULL),
bad_streams AS (
  SELECT * FROM plays_dedup WHERE user_id IS NULL OR track_id IS NULL OR listen_time IS NULL),
joined AS (
  SELECT p.user_id, p.track_id, p.listen_time, p.year, p.month, p.day, p.source_file, p.arrived_at,
         s.track_name, s.track_genre, s.duration_ms, u.user_name, u.user_age, u.user_country, u.created_at
  FROM present_plays p JOIN clean_songs s ON p.track_id = s.track_id JOIN clean_users u ON p.user_id = u.user_id),
validated AS (SELECT * FROM joined WHERE duration_ms > 0 AND user_age > 0),
bad_joined AS (SELECT * FROM joined WHERE duration_ms <= 0 OR user_age <= 0),
dispositions AS (
  SELECT r.user_id, r.track_id, r.listen_time, r.year, r.month, r.day, r.source_file, r.arrived_at,
         CASE WHEN r.rn > 1 THEN 'duplicate'
              WHEN r.user_id IS NULL OR r.track_id IS NULL OR r.listen_time IS NULL THEN 'null_field'
              WHEN s.track_id IS NULL THEN 'no_song'
              WHEN u.user_id IS NULL THEN 'no_user'
              WHEN s.duration_ms <= 0 OR u.user_age <= 0 THEN 'non_positive'
              ELSE 'valid' END AS reason
  FROM plays_ranked r
  LEFT JOIN clean_songs s ON r.track_id = s.track_id
  LEFT JOIN clean_users u ON r.user_id = u.user_id),
event_day_metrics AS (
  SELECT CAST(listen_time AT TIME ZONE 'UTC' AS DATE) AS metric_date, track_genre,
         count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
         CAST(sum(duration_ms) AS BIGINT) AS total_listening_time_ms,
         CAST(sum(duration_ms) AS DOUBLE) / count(DISTINCT user_id) AS avg_listening_time_per_user_ms
  FROM validated GROUP BY 1, 2)
