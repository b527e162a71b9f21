SELECT track_genre, count(*) AS total_genre_listens,
       CAST(row_number() OVER (ORDER BY count(*) DESC, track_genre) AS INTEGER) AS rank
FROM validated GROUP BY track_genre
