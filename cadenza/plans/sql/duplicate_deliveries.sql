SELECT user_id, track_id, listen_time, count(*) AS copies, count(DISTINCT source_file) AS files,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM streams
WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listen_time IS NOT NULL
GROUP BY user_id, track_id, listen_time
HAVING count(*) > 1
