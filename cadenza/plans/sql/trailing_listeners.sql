WITH played AS (SELECT DISTINCT CAST(listen_time AT TIME ZONE 'UTC' AS DATE) AS d, track_genre, user_id FROM validated),
calendar AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS metric_date FROM played),
near AS (SELECT metric_date, d, track_genre, user_id FROM calendar JOIN played ON d <= metric_date AND d > metric_date - 28)
SELECT metric_date, track_genre,
       count(DISTINCT user_id) FILTER (d = metric_date) AS listeners_1d,
       count(DISTINCT user_id) FILTER (d > metric_date - 7) AS listeners_7d,
       count(DISTINCT user_id) AS listeners_28d
FROM near GROUP BY metric_date, track_genre
UNION ALL
SELECT metric_date, NULL, count(DISTINCT user_id) FILTER (d = metric_date),
       count(DISTINCT user_id) FILTER (d > metric_date - 7), count(DISTINCT user_id)
FROM near GROUP BY metric_date
