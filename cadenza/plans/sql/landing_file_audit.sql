SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE reason = 'duplicate') AS duplicates,
       count(*) FILTER (WHERE reason = 'null_field') AS null_rejects,
       count(*) FILTER (WHERE reason IN ('no_song', 'no_user')) AS orphans,
       count(*) FILTER (WHERE reason = 'non_positive') AS range_rejects,
       count(*) FILTER (WHERE reason = 'valid') AS validated
FROM dispositions GROUP BY source_file
