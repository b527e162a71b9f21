SELECT CAST(listen_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(DISTINCT user_id) AS listeners,
       count(*) AS plays, CAST(sum(duration_ms) AS BIGINT) AS listening_time_ms
FROM validated GROUP BY 1
