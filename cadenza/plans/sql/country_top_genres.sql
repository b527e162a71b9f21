SELECT user_country, CAST(row_number() OVER (PARTITION BY user_country ORDER BY count(*) DESC, track_genre) AS INT) AS rank,
       track_genre, count(*) AS listen_count
FROM validated GROUP BY user_country, track_genre QUALIFY rank <= 3
