SELECT pers_id AS emp_id, last_name, first_name, middle_names, gender, email, birthdate,
       manager_id, job_id, j.name AS job_title, social_sec_num, warnings, salary
FROM persons
JOIN catalog_lists j ON j.kind = 'job' AND j.entry_id = job_id
WHERE ptype = 'E'
