SELECT DISTINCT title FROM exhibitions
WHERE title NOT IN (SELECT exhibition_title FROM exhibition_employees WHERE role = 'curator' AND exhibition_title IS NOT NULL)
