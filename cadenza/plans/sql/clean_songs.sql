SELECT * FROM clean_songs
