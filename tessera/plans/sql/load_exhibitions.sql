WITH p_exhibitions AS (
  SELECT row_number() OVER (ORDER BY start_date ASC NULLS FIRST, title ASC NULLS FIRST, end_date ASC NULLS FIRST, description ASC NULLS FIRST)::BIGINT AS exhibition_id,
         CASE WHEN length(title) > 200 AND length(rtrim(title, ' ')) <= 200 THEN substr(title, 1, 200) ELSE title END AS title, start_date, end_date, description
  FROM (SELECT DISTINCT * FROM exhibitions))
SELECT * FROM p_exhibitions
