SELECT track_id, track_genre, track_name, count(*) AS song_plays FROM validated GROUP BY ALL
