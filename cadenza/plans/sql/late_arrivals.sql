SELECT landing_date, event_date, CAST(landing_date - event_date AS INTEGER) AS lateness_days,
       count(*) AS plays, count(DISTINCT source_file) AS files
FROM (SELECT make_date(year, month, day) AS landing_date,
             CAST(listen_time AT TIME ZONE 'UTC' AS DATE) AS event_date, source_file
      FROM streams WHERE listen_time IS NOT NULL)
WHERE landing_date > event_date
GROUP BY landing_date, event_date
