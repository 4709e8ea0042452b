-- The versions valid at noon on 1 March 2024, with their dates as text.
SELECT * REPLACE (strftime(from_date, '%Y-%m-%d %H:%M:%S') AS from_date,
                  strftime(end_date, '%Y-%m-%d %H:%M:%S') AS end_date)
FROM dim_versions v
WHERE v.from_date <= TIMESTAMP '2024-03-01 12:00:00' AND v.end_date > TIMESTAMP '2024-03-01 12:00:00'
