SELECT 'visitor_email' AS reference, visitor_email AS value, count(*)::BIGINT AS n_rows FROM tickets
WHERE visitor_email IS NOT NULL AND visitor_email NOT IN (SELECT email FROM visitors WHERE email IS NOT NULL) GROUP BY visitor_email
UNION ALL
SELECT 'type_name', type_name, count(*) FROM tickets
WHERE type_name IS NOT NULL AND type_name NOT IN (SELECT type_name FROM ticket_types WHERE type_name IS NOT NULL) GROUP BY type_name
UNION ALL
SELECT 'exhibition_title', exhibition_title, count(*) FROM tickets
WHERE exhibition_title IS NOT NULL AND exhibition_title NOT IN (SELECT title FROM exhibitions WHERE title IS NOT NULL) GROUP BY exhibition_title
