SELECT make_date(year, month, day) AS landing_date, reason, count(*) AS plays
FROM dispositions GROUP BY 1, 2
