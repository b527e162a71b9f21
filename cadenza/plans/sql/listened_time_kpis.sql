WITH listened AS (
  SELECT v.*, least(duration_ms, coalesce(
    (SELECT max(played_ms) FROM play_stops p WHERE p.played_ms >= 0 AND p.user_id = v.user_id
     AND p.track_id = v.track_id AND p.listen_time = v.listen_time), duration_ms)) AS ms
  FROM validated v)
SELECT CAST(listen_time AT TIME ZONE 'UTC' AS DATE) AS metric_date, track_genre, count(*) AS listen_count,
       count(*) FILTER (WHERE ms < duration_ms) AS stopped_plays, count(DISTINCT user_id) AS unique_listeners,
       CAST(sum(ms) AS BIGINT) AS total_listened_ms,
       CAST(sum(ms) AS DOUBLE) / count(DISTINCT user_id) AS avg_listened_per_user_ms
FROM listened GROUP BY 1, 2
