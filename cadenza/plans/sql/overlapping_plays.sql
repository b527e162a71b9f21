WITH reports AS (
  SELECT user_id, track_id, listen_time, max(played_ms) AS played_ms FROM play_stops WHERE played_ms >= 0 GROUP BY 1, 2, 3),
runs AS (
  SELECT row_number() OVER () AS id, v.user_id, v.listen_time AS b,
         v.listen_time + to_milliseconds(least(v.duration_ms, coalesce(r.played_ms, v.duration_ms))) AS e
  FROM validated v LEFT JOIN reports r USING (user_id, track_id, listen_time)),
pairs AS (
  SELECT x.id, x.user_id, x.b, y.id AS other, y.b AS other_b, y.e AS other_e
  FROM runs x JOIN runs y ON x.user_id = y.user_id AND x.b < y.e AND y.b < x.e AND x.b < x.e AND y.b < y.e),
at_start AS (SELECT user_id, b, count(*) AS running FROM (
  SELECT DISTINCT user_id, b, other FROM pairs WHERE other_b <= b AND b < other_e) GROUP BY 1, 2)
SELECT user_id, (SELECT count(*) FROM runs r WHERE r.user_id = p.user_id) AS plays,
       count(DISTINCT id) AS overlapping_plays,
       (SELECT max(running) FROM at_start a WHERE a.user_id = p.user_id) AS peak_plays,
       (SELECT arg_min(b, (-running, b)) FROM at_start a WHERE a.user_id = p.user_id) AS peak_at
FROM pairs p WHERE id <> other GROUP BY user_id
