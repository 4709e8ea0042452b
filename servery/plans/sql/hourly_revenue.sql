SELECT date_trunc('hour', sold_at) AS sale_hour, count(*) AS lines, sum(quantity_sold)::BIGINT AS quantity,
       sum(amount) AS revenue, count(*) FILTER (load_timestamp > sold_at + INTERVAL 24 HOURS) AS late_lines
FROM {sale_lines}
GROUP BY ALL
