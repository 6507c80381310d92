SELECT 'visitors' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE length(rtrim(first_name, ' ')) > 100)::BIGINT AS n_over FROM visitors
UNION ALL SELECT 'visitors', 'last_name', count(*) FILTER (WHERE length(rtrim(last_name, ' ')) > 100) FROM visitors
UNION ALL SELECT 'visitors', 'email', count(*) FILTER (WHERE length(rtrim(email, ' ')) > 150) FROM visitors
UNION ALL SELECT 'visitors', 'phone', count(*) FILTER (WHERE length(rtrim(phone, ' ')) > 30) FROM visitors
UNION ALL SELECT 'employees', 'first_name', count(*) FILTER (WHERE length(rtrim(first_name, ' ')) > 100) FROM employees
UNION ALL SELECT 'employees', 'last_name', count(*) FILTER (WHERE length(rtrim(last_name, ' ')) > 100) FROM employees
UNION ALL SELECT 'employees', 'email', count(*) FILTER (WHERE length(rtrim(email, ' ')) > 150) FROM employees
UNION ALL SELECT 'employees', 'phone', count(*) FILTER (WHERE length(rtrim(phone, ' ')) > 30) FROM employees
UNION ALL SELECT 'employees', 'position', count(*) FILTER (WHERE length(rtrim(position, ' ')) > 100) FROM employees
UNION ALL SELECT 'artists', 'first_name', count(*) FILTER (WHERE length(rtrim(first_name, ' ')) > 100) FROM artists
UNION ALL SELECT 'artists', 'last_name', count(*) FILTER (WHERE length(rtrim(last_name, ' ')) > 100) FROM artists
UNION ALL SELECT 'artists', 'nationality', count(*) FILTER (WHERE length(rtrim(nationality, ' ')) > 100) FROM artists
UNION ALL SELECT 'artworks', 'title', count(*) FILTER (WHERE length(rtrim(title, ' ')) > 200) FROM artworks
UNION ALL SELECT 'artworks', 'medium', count(*) FILTER (WHERE length(rtrim(medium, ' ')) > 100) FROM artworks
UNION ALL SELECT 'artworks', 'dimensions', count(*) FILTER (WHERE length(rtrim(dimensions, ' ')) > 100) FROM artworks
UNION ALL SELECT 'exhibitions', 'title', count(*) FILTER (WHERE length(rtrim(title, ' ')) > 200) FROM exhibitions
UNION ALL SELECT 'ticket_types', 'type_name', count(*) FILTER (WHERE length(rtrim(type_name, ' ')) > 50) FROM ticket_types
UNION ALL SELECT 'exhibition_employees', 'role', count(*) FILTER (WHERE length(rtrim(role, ' ')) > 100) FROM exhibition_employees
