SELECT 'ticket_types' AS table_name, count(*)::BIGINT AS n_rows FROM ticket_types
UNION ALL SELECT 'visitors', count(*) FROM visitors
UNION ALL SELECT 'exhibitions', count(*) FROM exhibitions
UNION ALL SELECT 'artworks', count(*) FROM artworks
UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'artist_artworks', count(*) FROM artist_artworks
UNION ALL SELECT 'exhibition_artworks', count(*) FROM exhibition_artworks
UNION ALL SELECT 'exhibition_employees', count(*) FROM exhibition_employees
UNION ALL SELECT 'restorations', count(*) FROM restorations
UNION ALL SELECT 'tickets', count(*) FROM tickets
UNION ALL SELECT 'access_log', count(*) FROM access_log
