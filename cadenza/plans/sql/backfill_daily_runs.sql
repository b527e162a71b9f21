WITH runs AS (SELECT DISTINCT make_date(year, month, day) AS metric_date FROM streams),
landed AS (
  SELECT user_id, track_id, listen_time, min(make_date(year, month, day)) AS landed FROM streams GROUP BY ALL)
SELECT metric_date, track_genre, count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
       CAST(sum(duration_ms) AS BIGINT) AS total_listening_time_ms,
       CAST(sum(duration_ms) AS DOUBLE) / count(DISTINCT user_id) AS avg_listening_time_per_user_ms
FROM validated JOIN landed USING (user_id, track_id, listen_time) JOIN runs ON landed <= metric_date
GROUP BY metric_date, track_genre
