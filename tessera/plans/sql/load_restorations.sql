WITH p_artworks AS (
  SELECT row_number() OVER (ORDER BY title ASC NULLS FIRST, year_created ASC NULLS FIRST, medium ASC NULLS FIRST, dimensions ASC NULLS FIRST)::BIGINT AS artwork_id,
         CASE WHEN length(title) > 200 AND length(rtrim(title, ' ')) <= 200 THEN substr(title, 1, 200) ELSE title END AS title, year_created, CASE WHEN length(medium) > 100 AND length(rtrim(medium, ' ')) <= 100 THEN substr(medium, 1, 100) ELSE medium END AS medium, CASE WHEN length(dimensions) > 100 AND length(rtrim(dimensions, ' ')) <= 100 THEN substr(dimensions, 1, 100) ELSE dimensions END AS dimensions
  FROM (SELECT DISTINCT * FROM artworks)),
ia AS (SELECT title AS k, count(*) AS n, CASE WHEN count(*) = 1 THEN min(artwork_id) END AS id FROM p_artworks WHERE title IS NOT NULL AND TRUE GROUP BY title),
p_restorations AS (
  SELECT row_number() OVER (ORDER BY r.artwork_title ASC NULLS FIRST, r.restoration_date ASC NULLS FIRST, r.cost ASC NULLS FIRST, r.description ASC NULLS FIRST)::BIGINT AS restoration_id,
         ia.id AS artwork_id, r.restoration_date, r.description, CASE WHEN regexp_matches(r.cost, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(r.cost) AS DECIMAL(10,2)) END AS cost
  FROM (SELECT DISTINCT * FROM restorations) r LEFT JOIN ia ON ia.k = r.artwork_title)
SELECT * FROM p_restorations
