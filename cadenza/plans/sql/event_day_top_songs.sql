SELECT metric_date, track_genre, track_name, song_plays, CAST(rnk AS INTEGER) AS rank
FROM (SELECT CAST(listen_time AT TIME ZONE 'UTC' AS DATE) AS metric_date, track_genre, track_id, track_name,
             count(*) AS song_plays,
             row_number() OVER (PARTITION BY CAST(listen_time AT TIME ZONE 'UTC' AS DATE), track_genre
                                ORDER BY count(*) DESC, track_id) AS rnk
      FROM validated GROUP BY 1, 2, 3, 4)
WHERE rnk <= 3
