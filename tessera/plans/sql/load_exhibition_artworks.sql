WITH p_exhibitions AS (
  SELECT row_number() OVER (ORDER BY start_date ASC NULLS FIRST, title ASC NULLS FIRST, end_date ASC NULLS FIRST, description ASC NULLS FIRST)::BIGINT AS exhibition_id,
         CASE WHEN length(title) > 200 AND length(rtrim(title, ' ')) <= 200 THEN substr(title, 1, 200) ELSE title END AS title, start_date, end_date, description
  FROM (SELECT DISTINCT * FROM exhibitions)),
p_artworks AS (
  SELECT row_number() OVER (ORDER BY title ASC NULLS FIRST, year_created ASC NULLS FIRST, medium ASC NULLS FIRST, dimensions ASC NULLS FIRST)::BIGINT AS artwork_id,
         CASE WHEN length(title) > 200 AND length(rtrim(title, ' ')) <= 200 THEN substr(title, 1, 200) ELSE title END AS title, year_created, CASE WHEN length(medium) > 100 AND length(rtrim(medium, ' ')) <= 100 THEN substr(medium, 1, 100) ELSE medium END AS medium, CASE WHEN length(dimensions) > 100 AND length(rtrim(dimensions, ' ')) <= 100 THEN substr(dimensions, 1, 100) ELSE dimensions END AS dimensions
  FROM (SELECT DISTINCT * FROM artworks)),
ie AS (SELECT title AS k, count(*) AS n, CASE WHEN count(*) = 1 THEN min(exhibition_id) END AS id FROM p_exhibitions WHERE title IS NOT NULL AND TRUE GROUP BY title),
ia AS (SELECT title AS k, count(*) AS n, CASE WHEN count(*) = 1 THEN min(artwork_id) END AS id FROM p_artworks WHERE title IS NOT NULL AND TRUE GROUP BY title)
SELECT b.exhibition_title, b.artwork_title, b.display_order, ie.id AS exhibition_id, ia.id AS artwork_id
FROM (SELECT DISTINCT * FROM exhibition_artworks) b
LEFT JOIN ie ON ie.k = b.exhibition_title LEFT JOIN ia ON ia.k = b.artwork_title
