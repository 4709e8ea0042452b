SELECT dim_date_id, year(d)::INT AS year, ((quarter(d) + 1) // 2)::INT AS halfyear, quarter(d)::INT AS quarter,
       month(d)::INT AS month, upper(monthname(d)) AS monthname, day(d)::INT AS day, week(d)::INT AS week,
       isodow(d)::INT AS weekday, upper(dayname(d)) AS weekdayname, dayofyear(d)::INT AS dayofyear,
       count(isf_guid) AS lines, coalesce(sum(amount), 0) AS revenue
FROM (SELECT n::INT AS dim_date_id, DATE '2009-12-31' + n::INT AS d FROM generate_series(1, 7670) days (n))
LEFT JOIN {sale_lines} s USING (dim_date_id)
GROUP BY dim_date_id, d
