WITH p_artists AS (
  SELECT row_number() OVER (ORDER BY last_name ASC NULLS FIRST, first_name ASC NULLS FIRST, birth_date ASC NULLS FIRST, death_date ASC NULLS FIRST, nationality ASC NULLS FIRST, biography ASC NULLS FIRST)::BIGINT AS artist_id,
         CASE WHEN length(first_name) > 100 AND length(rtrim(first_name, ' ')) <= 100 THEN substr(first_name, 1, 100) ELSE first_name END AS first_name, CASE WHEN length(last_name) > 100 AND length(rtrim(last_name, ' ')) <= 100 THEN substr(last_name, 1, 100) ELSE last_name END AS last_name,
         CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(birth_date AS DATE) END AS birth_date, CASE WHEN regexp_full_match(death_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(death_date AS DATE) END AS death_date,
         CASE WHEN length(nationality) > 100 AND length(rtrim(nationality, ' ')) <= 100 THEN substr(nationality, 1, 100) ELSE nationality END AS nationality, biography
  FROM (SELECT DISTINCT * FROM artists)),
p_artworks AS (
  SELECT row_number() OVER (ORDER BY title ASC NULLS FIRST, year_created ASC NULLS FIRST, medium ASC NULLS FIRST, dimensions ASC NULLS FIRST)::BIGINT AS artwork_id,
         CASE WHEN length(title) > 200 AND length(rtrim(title, ' ')) <= 200 THEN substr(title, 1, 200) ELSE title END AS title, year_created, CASE WHEN length(medium) > 100 AND length(rtrim(medium, ' ')) <= 100 THEN substr(medium, 1, 100) ELSE medium END AS medium, CASE WHEN length(dimensions) > 100 AND length(rtrim(dimensions, ' ')) <= 100 THEN substr(dimensions, 1, 100) ELSE dimensions END AS dimensions
  FROM (SELECT DISTINCT * FROM artworks)),
il AS (SELECT last_name AS k, count(*) AS n, CASE WHEN count(*) = 1 THEN min(artist_id) END AS id
       FROM p_artists WHERE last_name IS NOT NULL GROUP BY last_name),
ifu AS (SELECT last_name AS k1, first_name AS k2, count(*) AS n, CASE WHEN count(*) = 1 THEN min(artist_id) END AS id
        FROM p_artists WHERE last_name IS NOT NULL AND first_name IS NOT NULL GROUP BY last_name, first_name),
ia AS (SELECT title AS k, count(*) AS n, CASE WHEN count(*) = 1 THEN min(artwork_id) END AS id FROM p_artworks WHERE title IS NOT NULL AND TRUE GROUP BY title)
SELECT b.artist_last_name, b.artist_first_name, b.artwork_title,
       CASE WHEN b.artist_first_name IS NULL THEN il.id ELSE ifu.id END AS artist_id, ia.id AS artwork_id
FROM (SELECT DISTINCT * FROM artist_artworks) b
LEFT JOIN il ON il.k = b.artist_last_name
LEFT JOIN ifu ON ifu.k1 = b.artist_last_name AND ifu.k2 = b.artist_first_name
LEFT JOIN ia ON ia.k = b.artwork_title
