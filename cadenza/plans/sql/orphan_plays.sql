SELECT p.user_id, p.track_id, p.listen_time, p.year, p.month, p.day, p.source_file, p.arrived_at,
       CASE WHEN s.track_id IS NULL AND u.user_id IS NULL THEN 'both'
            WHEN s.track_id IS NULL THEN 'song' ELSE 'user' END AS missing
FROM present_plays p
LEFT JOIN clean_songs s ON p.track_id = s.track_id
LEFT JOIN clean_users u ON p.user_id = u.user_id
WHERE s.track_id IS NULL OR u.user_id IS NULL
