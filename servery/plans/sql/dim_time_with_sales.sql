SELECT dim_time_id, hour, minute, count(isf_guid) AS lines, coalesce(sum(amount), 0) AS revenue
FROM (SELECT n::INT + 1 AS dim_time_id, n::INT // 60 AS hour, n::INT % 60 AS minute FROM range(1440) minutes (n))
LEFT JOIN {sale_lines} s USING (dim_time_id)
GROUP BY ALL
