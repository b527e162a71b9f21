SELECT 'users' AS table_name, reason, count(*) AS rows FROM (
  SELECT CASE WHEN rn > 1 THEN 'duplicate'
              WHEN user_id IS NULL OR user_name IS NULL OR user_age IS NULL THEN 'null_field'
              ELSE 'kept' END AS reason FROM users_ranked) GROUP BY reason
UNION ALL
SELECT 'songs', reason, count(*) FROM (
  SELECT CASE WHEN rn > 1 THEN 'duplicate'
              WHEN track_id IS NULL OR track_genre IS NULL OR duration_ms IS NULL THEN 'null_field'
              ELSE 'kept' END AS reason FROM songs_ranked) GROUP BY reason
