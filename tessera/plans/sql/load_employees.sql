WITH p_employees AS (
  SELECT row_number() OVER (ORDER BY last_name ASC NULLS FIRST, first_name ASC NULLS FIRST, email ASC NULLS FIRST, phone ASC NULLS FIRST, position ASC NULLS FIRST, hire_date ASC NULLS FIRST)::BIGINT AS employee_id,
         CASE WHEN length(first_name) > 100 AND length(rtrim(first_name, ' ')) <= 100 THEN substr(first_name, 1, 100) ELSE first_name END AS first_name, CASE WHEN length(last_name) > 100 AND length(rtrim(last_name, ' ')) <= 100 THEN substr(last_name, 1, 100) ELSE last_name END AS last_name, CASE WHEN length(email) > 150 AND length(rtrim(email, ' ')) <= 150 THEN substr(email, 1, 150) ELSE email END AS email,
         CASE WHEN length(phone) > 30 AND length(rtrim(phone, ' ')) <= 30 THEN substr(phone, 1, 30) ELSE phone END AS phone, CASE WHEN length(position) > 100 AND length(rtrim(position, ' ')) <= 100 THEN substr(position, 1, 100) ELSE position END AS position, hire_date
  FROM (SELECT DISTINCT * FROM employees))
SELECT * FROM p_employees
