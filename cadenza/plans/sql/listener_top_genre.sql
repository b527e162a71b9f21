SELECT user_id, total_plays, track_genre AS top_genre, plays AS top_genre_plays,
       CAST(plays AS DOUBLE) / total_plays AS top_genre_share
FROM (SELECT user_id, track_genre, count(*) AS plays,
             CAST(sum(count(*)) OVER (PARTITION BY user_id) AS BIGINT) AS total_plays,
             row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, track_genre) AS rnk
      FROM validated GROUP BY user_id, track_genre)
WHERE rnk = 1
