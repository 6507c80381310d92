WITH sales AS (
  SELECT ticket_ref, visitor_email, type_name, exhibition_title, purchase_ts, received_at,
         CASE WHEN regexp_full_match(visit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(visit_date AS DATE) END AS visit_date
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_ref ORDER BY received_at, visitor_email NULLS FIRST,
               type_name NULLS FIRST, exhibition_title NULLS FIRST, visit_date NULLS FIRST, purchase_ts NULLS FIRST) AS rn
        FROM tickets) WHERE rn = 1)
, exposure AS (
  SELECT DISTINCT c.artist_last_name, c.artist_first_name, s.exhibition_title
  FROM artist_artworks c JOIN exhibition_artworks s ON s.artwork_title = c.artwork_title)
SELECT e.artist_last_name, e.artist_first_name, count(*)::BIGINT AS n_exhibitions, coalesce(sum(n.n), 0)::BIGINT AS n_sales
FROM exposure e LEFT JOIN (SELECT exhibition_title, count(*) AS n FROM sales GROUP BY 1) n ON n.exhibition_title = e.exhibition_title
GROUP BY e.artist_last_name, e.artist_first_name
