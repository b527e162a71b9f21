SELECT DATE '2026-04-20' AS metric_date, track_genre, total_genre_listens, CAST(rnk AS INTEGER) AS rank
FROM (SELECT track_genre, count(*) AS total_genre_listens,
             row_number() OVER (ORDER BY count(*) DESC, track_genre) AS rnk
      FROM validated GROUP BY track_genre)
WHERE rnk <= 5
