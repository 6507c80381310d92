SELECT 'visitors' AS table_name, email AS key_value, count(*)::BIGINT AS n_rows
FROM (SELECT DISTINCT * FROM visitors) WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2
UNION ALL SELECT 'employees', email, count(*) FROM (SELECT DISTINCT * FROM employees) WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2
UNION ALL SELECT 'exhibitions', title, count(*) FROM (SELECT DISTINCT * FROM exhibitions) WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2
UNION ALL SELECT 'ticket_types', type_name, count(*) FROM (SELECT DISTINCT * FROM ticket_types) WHERE type_name IS NOT NULL GROUP BY type_name HAVING count(*) >= 2
