SELECT * FROM plays_dedup
