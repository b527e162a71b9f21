SELECT CAST(rnk AS INTEGER) AS rank, track_id, track_name, track_genre, song_plays
FROM (SELECT track_id, track_name, track_genre, count(*) AS song_plays,
             row_number() OVER (ORDER BY count(*) DESC, track_id) AS rnk
      FROM validated GROUP BY track_id, track_name, track_genre)
WHERE rnk <= 10
