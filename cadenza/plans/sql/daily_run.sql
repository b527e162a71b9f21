SELECT 'validate_and_enrich' AS job_name, '2026-04-20' AS run_date, 'SUCCESS' AS status,
       (SELECT count(*) FROM validated) AS row_count
UNION ALL
SELECT 'compute_kpis', '2026-04-20',
       CASE WHEN (SELECT count(*) FROM validated) > 0 THEN 'SUCCESS' ELSE 'SUCCESS_NO_DATA' END,
       (SELECT count(*) FROM validated)
UNION ALL
SELECT 'archive_validated', '2026-04-20', 'SUCCESS', (SELECT count(*) FROM validated)
WHERE (SELECT count(*) FROM validated) > 0
UNION ALL
SELECT 'publish_kpis', '2026-04-20',
       CASE WHEN n = 0 THEN 'SUCCESS_NO_DATA' WHEN bad = 0 THEN 'SUCCESS' WHEN good = 0 THEN 'FAILED'
            ELSE 'PARTIAL_SUCCESS' END,
       good
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE track_genre <> '') AS good,
             count(*) FILTER (WHERE track_genre = '') AS bad
      FROM (SELECT DISTINCT track_genre FROM validated))
