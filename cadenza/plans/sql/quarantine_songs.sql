SELECT *, DATE '2026-04-20' AS processed_date FROM bad_songs
