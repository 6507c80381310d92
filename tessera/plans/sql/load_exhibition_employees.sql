WITH p_exhibitions AS (
  SELECT row_number() OVER (ORDER BY start_date ASC NULLS FIRST, title ASC NULLS FIRST, end_date ASC NULLS FIRST, description ASC NULLS FIRST)::BIGINT AS exhibition_id,
         CASE WHEN length(title) > 200 AND length(rtrim(title, ' ')) <= 200 THEN substr(title, 1, 200) ELSE title END AS title, start_date, end_date, description
  FROM (SELECT DISTINCT * FROM exhibitions)),
p_employees AS (
  SELECT row_number() OVER (ORDER BY last_name ASC NULLS FIRST, first_name ASC NULLS FIRST, email ASC NULLS FIRST, phone ASC NULLS FIRST, position ASC NULLS FIRST, hire_date ASC NULLS FIRST)::BIGINT AS employee_id,
         CASE WHEN length(first_name) > 100 AND length(rtrim(first_name, ' ')) <= 100 THEN substr(first_name, 1, 100) ELSE first_name END AS first_name, CASE WHEN length(last_name) > 100 AND length(rtrim(last_name, ' ')) <= 100 THEN substr(last_name, 1, 100) ELSE last_name END AS last_name, CASE WHEN length(email) > 150 AND length(rtrim(email, ' ')) <= 150 THEN substr(email, 1, 150) ELSE email END AS email,
         CASE WHEN length(phone) > 30 AND length(rtrim(phone, ' ')) <= 30 THEN substr(phone, 1, 30) ELSE phone END AS phone, CASE WHEN length(position) > 100 AND length(rtrim(position, ' ')) <= 100 THEN substr(position, 1, 100) ELSE position END AS position, hire_date
  FROM (SELECT DISTINCT * FROM employees)),
ie AS (SELECT title AS k, count(*) AS n, CASE WHEN count(*) = 1 THEN min(exhibition_id) END AS id FROM p_exhibitions WHERE title IS NOT NULL AND TRUE GROUP BY title),
im AS (SELECT email AS k, count(*) AS n, CASE WHEN count(*) = 1 THEN min(employee_id) END AS id FROM p_employees WHERE email IS NOT NULL AND TRUE GROUP BY email)
SELECT b.exhibition_title, b.employee_email, CASE WHEN length(b.role) > 100 AND length(rtrim(b.role, ' ')) <= 100 THEN substr(b.role, 1, 100) ELSE b.role END AS role, ie.id AS exhibition_id, im.id AS employee_id
FROM (SELECT DISTINCT * FROM exhibition_employees) b
LEFT JOIN ie ON ie.k = b.exhibition_title LEFT JOIN im ON im.k = b.employee_email
