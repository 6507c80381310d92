WITH sales AS (
    SELECT * FROM tickets
    QUALIFY row_number() OVER (PARTITION BY ticket_ref ORDER BY received_at NULLS FIRST, visitor_email NULLS FIRST,
        type_name NULLS FIRST, exhibition_title NULLS FIRST, visit_date NULLS FIRST, purchase_ts NULLS FIRST) = 1
),
seen AS (SELECT DISTINCT exhibition_title AS title, visitor_email AS email FROM sales WHERE visitor_email IS NOT NULL),
audience AS (SELECT title, count(*) AS n FROM seen GROUP BY title),
pairs AS (
    SELECT a.title AS title_a, b.title AS title_b, count(*) AS n_shared
    FROM seen a JOIN seen b ON a.email = b.email AND a.title < b.title GROUP BY ALL
)
SELECT title_a, title_b, a.n AS n_a, b.n AS n_b, n_shared, n_shared / (a.n + b.n - n_shared) AS overlap
FROM pairs JOIN audience a ON a.title = title_a JOIN audience b ON b.title = title_b
