SELECT 'artist_artworks' AS table_name,
       concat_ws(' | ', coalesce(artist_last_name, ''), coalesce(artist_first_name, ''), coalesce(artwork_title, '')) AS pair,
       count(*)::BIGINT AS n_rows, count(DISTINCT (artist_last_name, artist_first_name, artwork_title))::BIGINT AS n_variants
FROM artist_artworks GROUP BY artist_last_name, artist_first_name, artwork_title HAVING count(*) >= 2
UNION ALL
SELECT 'exhibition_artworks', concat_ws(' | ', coalesce(exhibition_title, ''), coalesce(artwork_title, '')),
       count(*), count(DISTINCT (exhibition_title, artwork_title, display_order))
FROM exhibition_artworks GROUP BY exhibition_title, artwork_title HAVING count(*) >= 2
UNION ALL
SELECT 'exhibition_employees', concat_ws(' | ', coalesce(exhibition_title, ''), coalesce(employee_email, '')),
       count(*), count(DISTINCT (exhibition_title, employee_email, role))
FROM exhibition_employees GROUP BY exhibition_title, employee_email HAVING count(*) >= 2
