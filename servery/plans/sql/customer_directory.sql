SELECT pers_id, last_name, first_name, middle_names, gender, email, birthdate
FROM persons
WHERE ptype = 'C'
