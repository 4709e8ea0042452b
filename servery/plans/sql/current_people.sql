SELECT dimension, member_id, v.from_date, v.end_date, l.original_emp_id AS original_id,
       v.last_name, v.first_name, v.middle_names, l.gender, l.birthdate, NULL AS email, l.original_job_id, v.job_title
FROM {versions_at_instant} v
JOIN {latest_versions} l USING (dimension, member_id)
WHERE dimension = 'DIM_EMPLOYEES'
UNION ALL
SELECT dimension, member_id, NULL, NULL, original_pers_id,
       last_name, first_name, middle_names, gender, birthdate, email, NULL, NULL
FROM {latest_versions}
WHERE dimension = 'DIM_CUSTOMERS'
