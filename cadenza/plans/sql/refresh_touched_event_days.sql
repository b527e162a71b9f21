SELECT * FROM event_day_metrics
WHERE metric_date IN (SELECT CAST(listen_time AT TIME ZONE 'UTC' AS DATE) FROM validated
                      WHERE make_date(year, month, day) = DATE '2026-03-20')
