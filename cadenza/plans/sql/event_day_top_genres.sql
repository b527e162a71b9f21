SELECT metric_date, track_genre, total_genre_listens, CAST(rnk AS INTEGER) AS rank
FROM (SELECT CAST(listen_time AT TIME ZONE 'UTC' AS DATE) AS metric_date, track_genre,
             count(*) AS total_genre_listens,
             row_number() OVER (PARTITION BY CAST(listen_time AT TIME ZONE 'UTC' AS DATE)
                                ORDER BY count(*) DESC, track_genre) AS rnk
      FROM validated GROUP BY 1, 2)
WHERE rnk <= 5
