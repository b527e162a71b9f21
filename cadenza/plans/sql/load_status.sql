SELECT metric_date, loaded_items, failed_rows,
       CASE WHEN failed_rows = 0 THEN 'SUCCESS' WHEN loaded_items = 0 THEN 'FAILED'
            ELSE 'PARTIAL_SUCCESS' END AS status
FROM (SELECT COALESCE(strftime(metric_date, '%Y-%m-%d'), '2026-04-20') AS metric_date,
             count(DISTINCT track_genre) FILTER (WHERE NOT bad) AS loaded_items,
             count(*) FILTER (WHERE bad) AS failed_rows
      FROM (SELECT DISTINCT *, (track_genre IS NULL OR track_genre = ''
                                OR COALESCE(isnan(avg_listening_time_per_user_ms), false)) AS bad
            FROM pending_genre_metrics)
      GROUP BY 1)
