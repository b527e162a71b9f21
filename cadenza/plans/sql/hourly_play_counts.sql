SELECT date_trunc('hour', listen_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM validated GROUP BY 1
