WITH a AS (SELECT DISTINCT * FROM artists), w AS (SELECT DISTINCT * FROM artworks),
e AS (SELECT DISTINCT * FROM exhibitions), m AS (SELECT DISTINCT * FROM employees),
refs AS (
  SELECT 'artist_artworks' AS table_name, 'artist' AS reference,
         (SELECT count(*) FROM a WHERE a.last_name = c.artist_last_name
            AND (c.artist_first_name IS NULL OR a.first_name = c.artist_first_name)) AS n FROM artist_artworks c
  UNION ALL SELECT 'artist_artworks', 'artwork', (SELECT count(*) FROM w WHERE w.title = c.artwork_title) FROM artist_artworks c
  UNION ALL SELECT 'exhibition_artworks', 'exhibition', (SELECT count(*) FROM e WHERE e.title = b.exhibition_title) FROM exhibition_artworks b
  UNION ALL SELECT 'exhibition_artworks', 'artwork', (SELECT count(*) FROM w WHERE w.title = b.artwork_title) FROM exhibition_artworks b
  UNION ALL SELECT 'exhibition_employees', 'exhibition', (SELECT count(*) FROM e WHERE e.title = b.exhibition_title) FROM exhibition_employees b
  UNION ALL SELECT 'exhibition_employees', 'employee', (SELECT count(*) FROM m WHERE m.email = b.employee_email) FROM exhibition_employees b
  UNION ALL SELECT 'restorations', 'artwork', (SELECT count(*) FROM w WHERE w.title = r.artwork_title) FROM restorations r)
SELECT table_name, reference, CASE WHEN n = 0 THEN 'none' ELSE 'several' END AS outcome, count(*)::BIGINT AS n_rows
FROM refs WHERE n <> 1 GROUP BY ALL
