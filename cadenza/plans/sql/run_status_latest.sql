SELECT job_name, run_date, status, message, written_at, writes
FROM (SELECT *, row_number() OVER (PARTITION BY job_name, run_date
                                   ORDER BY written_at DESC, status DESC, message DESC) AS rnk,
             count(*) OVER (PARTITION BY job_name, run_date) AS writes
      FROM job_status)
WHERE rnk = 1
