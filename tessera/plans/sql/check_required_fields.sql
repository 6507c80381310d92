SELECT 'visitors' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL)::BIGINT AS n_nulls FROM visitors
UNION ALL SELECT 'visitors', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM visitors
UNION ALL SELECT 'artists', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM artists
UNION ALL SELECT 'artists', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM artists
UNION ALL SELECT 'employees', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM employees
UNION ALL SELECT 'employees', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM employees
UNION ALL SELECT 'employees', 'position', count(*) FILTER (WHERE position IS NULL) FROM employees
UNION ALL SELECT 'exhibitions', 'title', count(*) FILTER (WHERE title IS NULL) FROM exhibitions
UNION ALL SELECT 'exhibitions', 'start_date', count(*) FILTER (WHERE start_date IS NULL) FROM exhibitions
UNION ALL SELECT 'artworks', 'title', count(*) FILTER (WHERE title IS NULL) FROM artworks
UNION ALL SELECT 'restorations', 'artwork_title', count(*) FILTER (WHERE artwork_title IS NULL) FROM restorations
UNION ALL SELECT 'restorations', 'restoration_date', count(*) FILTER (WHERE restoration_date IS NULL) FROM restorations
UNION ALL SELECT 'restorations', 'cost', count(*) FILTER (WHERE cost IS NULL) FROM restorations
UNION ALL SELECT 'ticket_types', 'type_name', count(*) FILTER (WHERE type_name IS NULL) FROM ticket_types
UNION ALL SELECT 'ticket_types', 'price', count(*) FILTER (WHERE price IS NULL) FROM ticket_types
UNION ALL SELECT 'exhibition_employees', 'role', count(*) FILTER (WHERE role IS NULL) FROM exhibition_employees
UNION ALL SELECT 'tickets', 'visitor_email', count(*) FILTER (WHERE visitor_email IS NULL) FROM tickets
UNION ALL SELECT 'tickets', 'type_name', count(*) FILTER (WHERE type_name IS NULL) FROM tickets
UNION ALL SELECT 'tickets', 'exhibition_title', count(*) FILTER (WHERE exhibition_title IS NULL) FROM tickets
UNION ALL SELECT 'tickets', 'visit_date', count(*) FILTER (WHERE visit_date IS NULL) FROM tickets
