SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value,
       CAST(sum(c) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT user_id, user_name, user_age, user_country, created_at, count(*) AS c
      FROM users WHERE user_id IS NOT NULL GROUP BY ALL)
GROUP BY user_id HAVING sum(c) > 1
UNION ALL
SELECT 'songs', track_id, CAST(sum(c) AS BIGINT), count(*)
FROM (SELECT track_id, track_name, track_genre, duration_ms, count(*) AS c
      FROM songs WHERE track_id IS NOT NULL GROUP BY ALL)
GROUP BY track_id HAVING sum(c) > 1
