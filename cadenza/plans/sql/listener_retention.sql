WITH active AS (SELECT DISTINCT user_id, CAST(listen_time AT TIME ZONE 'UTC' AS DATE) AS d FROM validated)
SELECT a.d AS event_date, count(*) AS listeners,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active p WHERE p.user_id = a.user_id AND p.d = a.d - 1))
         AS returning_from_previous_day,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active p WHERE p.user_id = a.user_id
                                      AND p.d BETWEEN a.d - 7 AND a.d - 1)) AS returning_within_7_days
FROM active a GROUP BY a.d
