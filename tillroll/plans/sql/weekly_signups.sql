SELECT CAST(registration_date - CAST(((datediff('day', DATE '2021-01-01', registration_date) % 7) + 7) % 7 AS INTEGER) AS DATE) AS calendar_week,
       count(*) AS total_runners
FROM runners GROUP BY ALL
