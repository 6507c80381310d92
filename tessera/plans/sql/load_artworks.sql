WITH p_artworks AS (
  SELECT row_number() OVER (ORDER BY title ASC NULLS FIRST, year_created ASC NULLS FIRST, medium ASC NULLS FIRST, dimensions ASC NULLS FIRST)::BIGINT AS artwork_id,
         CASE WHEN length(title) > 200 AND length(rtrim(title, ' ')) <= 200 THEN substr(title, 1, 200) ELSE title END AS title, year_created, CASE WHEN length(medium) > 100 AND length(rtrim(medium, ' ')) <= 100 THEN substr(medium, 1, 100) ELSE medium END AS medium, CASE WHEN length(dimensions) > 100 AND length(rtrim(dimensions, ' ')) <= 100 THEN substr(dimensions, 1, 100) ELSE dimensions END AS dimensions
  FROM (SELECT DISTINCT * FROM artworks))
SELECT * FROM p_artworks
