SELECT *, CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
               THEN make_date(year, month, 1) END AS date
FROM arrival_stats
