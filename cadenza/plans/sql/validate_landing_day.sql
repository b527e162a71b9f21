SELECT *, DATE '2026-04-20' AS processed_date FROM validated
WHERE make_date(year, month, day) = DATE '2026-03-15'
