WITH sales AS (
  SELECT ticket_ref, visitor_email, type_name, exhibition_title, purchase_ts, received_at,
         CASE WHEN regexp_full_match(visit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(visit_date AS DATE) END AS visit_date
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_ref ORDER BY received_at, visitor_email NULLS FIRST,
               type_name NULLS FIRST, exhibition_title NULLS FIRST, visit_date NULLS FIRST, purchase_ts NULLS FIRST) AS rn
        FROM tickets) WHERE rn = 1)
SELECT exhibition_title, visit_date, count(*)::BIGINT AS n_sales FROM sales WHERE visit_date IS NOT NULL GROUP BY ALL
