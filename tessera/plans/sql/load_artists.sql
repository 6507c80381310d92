WITH p_artists AS (
  SELECT row_number() OVER (ORDER BY last_name ASC NULLS FIRST, first_name ASC NULLS FIRST, birth_date ASC NULLS FIRST, death_date ASC NULLS FIRST, nationality ASC NULLS FIRST, biography ASC NULLS FIRST)::BIGINT AS artist_id,
         CASE WHEN length(first_name) > 100 AND length(rtrim(first_name, ' ')) <= 100 THEN substr(first_name, 1, 100) ELSE first_name END AS first_name, CASE WHEN length(last_name) > 100 AND length(rtrim(last_name, ' ')) <= 100 THEN substr(last_name, 1, 100) ELSE last_name END AS last_name,
         CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(birth_date AS DATE) END AS birth_date, CASE WHEN regexp_full_match(death_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(death_date AS DATE) END AS death_date,
         CASE WHEN length(nationality) > 100 AND length(rtrim(nationality, ' ')) <= 100 THEN substr(nationality, 1, 100) ELSE nationality END AS nationality, biography
  FROM (SELECT DISTINCT * FROM artists))
SELECT * FROM p_artists
