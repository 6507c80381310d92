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
p_exhibitions AS (
  SELECT row_number() OVER (ORDER BY start_date ASC NULLS FIRST, title ASC NULLS FIRST, end_date ASC NULLS FIRST, description ASC NULLS FIRST)::BIGINT AS exhibition_id,
         CASE WHEN length(title) > 200 AND length(rtrim(title, ' ')) <= 200 THEN substr(title, 1, 200) ELSE title END AS title, start_date, end_date, description
  FROM (SELECT DISTINCT * FROM exhibitions)),
p_employees AS (
  SELECT row_number() OVER (ORDER BY last_name ASC NULLS FIRST, first_name ASC NULLS FIRST, email ASC NULLS FIRST, phone ASC NULLS FIRST, position ASC NULLS FIRST, hire_date ASC NULLS FIRST)::BIGINT AS employee_id,
         CASE WHEN length(first_name) > 100 AND length(rtrim(first_name, ' ')) <= 100 THEN substr(first_name, 1, 100) ELSE first_name END AS first_name, CASE WHEN length(last_name) > 100 AND length(rtrim(last_name, ' ')) <= 100 THEN substr(last_name, 1, 100) ELSE last_name END AS last_name, CASE WHEN length(email) > 150 AND length(rtrim(email, ' ')) <= 150 THEN substr(email, 1, 150) ELSE email END AS email,
         CASE WHEN length(phone) > 30 AND length(rtrim(phone, ' ')) <= 30 THEN substr(phone, 1, 30) ELSE phone END AS phone, CASE WHEN length(position) > 100 AND length(rtrim(position, ' ')) <= 100 THEN substr(position, 1, 100) ELSE position END AS position, hire_date
  FROM (SELECT DISTINCT * FROM employees)),
p_visitors AS (
  SELECT row_number() OVER (ORDER BY registered_at ASC NULLS FIRST, email ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, phone ASC NULLS FIRST)::BIGINT AS visitor_id,
         CASE WHEN length(first_name) > 100 AND length(rtrim(first_name, ' ')) <= 100 THEN substr(first_name, 1, 100) ELSE first_name END AS first_name, CASE WHEN length(last_name) > 100 AND length(rtrim(last_name, ' ')) <= 100 THEN substr(last_name, 1, 100) ELSE last_name END AS last_name, CASE WHEN length(email) > 150 AND length(rtrim(email, ' ')) <= 150 THEN substr(email, 1, 150) ELSE email END AS email,
         CASE WHEN length(phone) > 30 AND length(rtrim(phone, ' ')) <= 30 THEN substr(phone, 1, 30) ELSE phone END AS phone
  FROM (SELECT DISTINCT * FROM visitors)),
p_ticket_types AS (
  SELECT row_number() OVER (ORDER BY listed_at ASC NULLS FIRST, type_name ASC NULLS FIRST)::BIGINT AS ticket_type_id,
         CASE WHEN length(type_name) > 50 AND length(rtrim(type_name, ' ')) <= 50 THEN substr(type_name, 1, 50) ELSE type_name END AS type_name, TRY_CAST(price AS DECIMAL(8,2)) AS price
  FROM (SELECT DISTINCT * FROM ticket_types)),
iv AS (SELECT email AS k, count(*) AS n, CASE WHEN count(*) = 1 THEN min(visitor_id) END AS id FROM p_visitors WHERE email IS NOT NULL AND TRUE GROUP BY email),
it AS (SELECT type_name AS k, count(*) AS n, CASE WHEN count(*) = 1 THEN min(ticket_type_id) END AS id FROM p_ticket_types WHERE type_name IS NOT NULL AND TRUE GROUP BY type_name),
ie AS (SELECT title AS k, count(*) AS n, CASE WHEN count(*) = 1 THEN min(exhibition_id) END AS id FROM p_exhibitions WHERE title IS NOT NULL AND TRUE GROUP BY title),
ia AS (SELECT title AS k, count(*) AS n, CASE WHEN count(*) = 1 THEN min(artwork_id) END AS id FROM p_artworks WHERE title IS NOT NULL AND TRUE GROUP BY title),
im AS (SELECT email AS k, count(*) AS n, CASE WHEN count(*) = 1 THEN min(employee_id) END AS id FROM p_employees WHERE email IS NOT NULL AND TRUE GROUP BY email),
sales AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ticket_ref ORDER BY received_at, visitor_email NULLS FIRST,
                 type_name NULLS FIRST, exhibition_title NULLS FIRST, visit_date NULLS FIRST, purchase_ts NULLS FIRST) AS rn
                 FROM tickets) WHERE rn = 1),
d_artists AS (SELECT DISTINCT * FROM artists), d_artworks AS (SELECT DISTINCT * FROM artworks),
d_exhibitions AS (SELECT DISTINCT * FROM exhibitions), d_employees AS (SELECT DISTINCT * FROM employees),
d_visitors AS (SELECT DISTINCT * FROM visitors), d_ticket_types AS (SELECT DISTINCT * FROM ticket_types),
il AS (SELECT last_name AS k, count(*) AS n, CASE WHEN count(*) = 1 THEN min(artist_id) END AS id
       FROM p_artists WHERE last_name IS NOT NULL GROUP BY last_name),
ifu AS (SELECT last_name AS k1, first_name AS k2, count(*) AS n, CASE WHEN count(*) = 1 THEN min(artist_id) END AS id
        FROM p_artists WHERE last_name IS NOT NULL AND first_name IS NOT NULL GROUP BY last_name, first_name),
r_artist_artworks AS (
  SELECT CASE WHEN b.artist_first_name IS NULL THEN il.id ELSE ifu.id END AS artist_id,
         CASE WHEN b.artist_first_name IS NULL THEN coalesce(il.n, 0) ELSE coalesce(ifu.n, 0) END AS an,
         ia.id AS artwork_id, coalesce(ia.n, 0) AS wn
  FROM (SELECT DISTINCT * FROM artist_artworks) b LEFT JOIN il ON il.k = b.artist_last_name
  LEFT JOIN ifu ON ifu.k1 = b.artist_last_name AND ifu.k2 = b.artist_first_name LEFT JOIN ia ON ia.k = b.artwork_title),
r_exhibition_artworks AS (
  SELECT ie.id AS exhibition_id, coalesce(ie.n, 0) AS en, ia.id AS artwork_id, coalesce(ia.n, 0) AS wn
  FROM (SELECT DISTINCT * FROM exhibition_artworks) b LEFT JOIN ie ON ie.k = b.exhibition_title LEFT JOIN ia ON ia.k = b.artwork_title),
r_exhibition_employees AS (
  SELECT b.role, ie.id AS exhibition_id, coalesce(ie.n, 0) AS en, im.id AS employee_id, coalesce(im.n, 0) AS mn
  FROM (SELECT DISTINCT * FROM exhibition_employees) b LEFT JOIN ie ON ie.k = b.exhibition_title LEFT JOIN im ON im.k = b.employee_email),
r_restorations AS (
  SELECT r.restoration_date, r.cost, CASE WHEN regexp_matches(r.cost, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(r.cost) AS DECIMAL(10,2)) END AS c, coalesce(ia.n, 0) AS wn
  FROM (SELECT DISTINCT * FROM restorations) r LEFT JOIN ia ON ia.k = r.artwork_title),
r_tickets AS (
  SELECT coalesce(iv.n, 0) AS vn, coalesce(it.n, 0) AS tn, coalesce(ie.n, 0) AS en, CASE WHEN regexp_full_match(s.visit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(s.visit_date AS DATE) END AS visit
  FROM sales s LEFT JOIN iv ON iv.k = s.visitor_email LEFT JOIN it ON it.k = s.type_name LEFT JOIN ie ON ie.k = s.exhibition_title),
report AS (
SELECT 'artists' AS table_name, 'first_name_null' AS rule, (SELECT count(*) FILTER (WHERE first_name IS NULL) FROM d_artists)::BIGINT AS n_violations
UNION ALL SELECT 'artists' AS table_name, 'last_name_null' AS rule, (SELECT count(*) FILTER (WHERE last_name IS NULL) FROM d_artists)::BIGINT AS n_violations
UNION ALL SELECT 'artists' AS table_name, 'first_name_too_long' AS rule, (SELECT count(*) FILTER (WHERE length(rtrim(first_name, ' ')) > 100) FROM d_artists)::BIGINT AS n_violations
UNION ALL SELECT 'artists' AS table_name, 'last_name_too_long' AS rule, (SELECT count(*) FILTER (WHERE length(rtrim(last_name, ' ')) > 100) FROM d_artists)::BIGINT AS n_violations
UNION ALL SELECT 'artists' AS table_name, 'nationality_too_long' AS rule, (SELECT count(*) FILTER (WHERE length(rtrim(nationality, ' ')) > 100) FROM d_artists)::BIGINT AS n_violations
UNION ALL SELECT 'artists' AS table_name, 'birth_date_invalid' AS rule, (SELECT count(*) FILTER (WHERE birth_date IS NOT NULL AND (CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(birth_date AS DATE) END) IS NULL) FROM d_artists)::BIGINT AS n_violations
UNION ALL SELECT 'artists' AS table_name, 'death_date_invalid' AS rule, (SELECT count(*) FILTER (WHERE death_date IS NOT NULL AND (CASE WHEN regexp_full_match(death_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(death_date AS DATE) END) IS NULL) FROM d_artists)::BIGINT AS n_violations
UNION ALL SELECT 'artworks' AS table_name, 'title_null' AS rule, (SELECT count(*) FILTER (WHERE title IS NULL) FROM d_artworks)::BIGINT AS n_violations
UNION ALL SELECT 'artworks' AS table_name, 'title_too_long' AS rule, (SELECT count(*) FILTER (WHERE length(rtrim(title, ' ')) > 200) FROM d_artworks)::BIGINT AS n_violations
UNION ALL SELECT 'artworks' AS table_name, 'medium_too_long' AS rule, (SELECT count(*) FILTER (WHERE length(rtrim(medium, ' ')) > 100) FROM d_artworks)::BIGINT AS n_violations
UNION ALL SELECT 'artworks' AS table_name, 'dimensions_too_long' AS rule, (SELECT count(*) FILTER (WHERE length(rtrim(dimensions, ' ')) > 100) FROM d_artworks)::BIGINT AS n_violations
UNION ALL SELECT 'exhibitions' AS table_name, 'title_null' AS rule, (SELECT count(*) FILTER (WHERE title IS NULL) FROM d_exhibitions)::BIGINT AS n_violations
UNION ALL SELECT 'exhibitions' AS table_name, 'start_date_null' AS rule, (SELECT count(*) FILTER (WHERE start_date IS NULL) FROM d_exhibitions)::BIGINT AS n_violations
UNION ALL SELECT 'exhibitions' AS table_name, 'title_too_long' AS rule, (SELECT count(*) FILTER (WHERE length(rtrim(title, ' ')) > 200) FROM d_exhibitions)::BIGINT AS n_violations
UNION ALL SELECT 'exhibitions' AS table_name, 'start_date_floor' AS rule, (SELECT count(*) FILTER (WHERE start_date <= DATE '2026-01-01') FROM d_exhibitions)::BIGINT AS n_violations
UNION ALL SELECT 'exhibitions', 'title_not_unique', ((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM d_exhibitions WHERE title IS NOT NULL GROUP BY title HAVING count(*) > 1)))::BIGINT
UNION ALL SELECT 'employees' AS table_name, 'first_name_null' AS rule, (SELECT count(*) FILTER (WHERE first_name IS NULL) FROM d_employees)::BIGINT AS n_violations
UNION ALL SELECT 'employees' AS table_name, 'last_name_null' AS rule, (SELECT count(*) FILTER (WHERE last_name IS NULL) FROM d_employees)::BIGINT AS n_violations
UNION ALL SELECT 'employees' AS table_name, 'position_null' AS rule, (SELECT count(*) FILTER (WHERE position IS NULL) FROM d_employees)::BIGINT AS n_violations
UNION ALL SELECT 'employees' AS table_name, 'first_name_too_long' AS rule, (SELECT count(*) FILTER (WHERE length(rtrim(first_name, ' ')) > 100) FROM d_employees)::BIGINT AS n_violations
UNION ALL SELECT 'employees' AS table_name, 'last_name_too_long' AS rule, (SELECT count(*) FILTER (WHERE length(rtrim(last_name, ' ')) > 100) FROM d_employees)::BIGINT AS n_violations
UNION ALL SELECT 'employees' AS table_name, 'email_too_long' AS rule, (SELECT count(*) FILTER (WHERE length(rtrim(email, ' ')) > 150) FROM d_employees)::BIGINT AS n_violations
UNION ALL SELECT 'employees' AS table_name, 'phone_too_long' AS rule, (SELECT count(*) FILTER (WHERE length(rtrim(phone, ' ')) > 30) FROM d_employees)::BIGINT AS n_violations
UNION ALL SELECT 'employees' AS table_name, 'position_too_long' AS rule, (SELECT count(*) FILTER (WHERE length(rtrim(position, ' ')) > 100) FROM d_employees)::BIGINT AS n_violations
UNION ALL SELECT 'employees', 'email_not_unique', ((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM d_employees WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)))::BIGINT
UNION ALL SELECT 'visitors' AS table_name, 'first_name_null' AS rule, (SELECT count(*) FILTER (WHERE first_name IS NULL) FROM d_visitors)::BIGINT AS n_violations
UNION ALL SELECT 'visitors' AS table_name, 'last_name_null' AS rule, (SELECT count(*) FILTER (WHERE last_name IS NULL) FROM d_visitors)::BIGINT AS n_violations
UNION ALL SELECT 'visitors' AS table_name, 'first_name_too_long' AS rule, (SELECT count(*) FILTER (WHERE length(rtrim(first_name, ' ')) > 100) FROM d_visitors)::BIGINT AS n_violations
UNION ALL SELECT 'visitors' AS table_name, 'last_name_too_long' AS rule, (SELECT count(*) FILTER (WHERE length(rtrim(last_name, ' ')) > 100) FROM d_visitors)::BIGINT AS n_violations
UNION ALL SELECT 'visitors' AS table_name, 'email_too_long' AS rule, (SELECT count(*) FILTER (WHERE length(rtrim(email, ' ')) > 150) FROM d_visitors)::BIGINT AS n_violations
UNION ALL SELECT 'visitors' AS table_name, 'phone_too_long' AS rule, (SELECT count(*) FILTER (WHERE length(rtrim(phone, ' ')) > 30) FROM d_visitors)::BIGINT AS n_violations
UNION ALL SELECT 'visitors', 'email_not_unique', ((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM d_visitors WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)))::BIGINT
UNION ALL SELECT 'ticket_types' AS table_name, 'type_name_null' AS rule, (SELECT count(*) FILTER (WHERE type_name IS NULL) FROM d_ticket_types)::BIGINT AS n_violations
UNION ALL SELECT 'ticket_types' AS table_name, 'price_null' AS rule, (SELECT count(*) FILTER (WHERE price IS NULL) FROM d_ticket_types)::BIGINT AS n_violations
UNION ALL SELECT 'ticket_types' AS table_name, 'type_name_too_long' AS rule, (SELECT count(*) FILTER (WHERE length(rtrim(type_name, ' ')) > 50) FROM d_ticket_types)::BIGINT AS n_violations
UNION ALL SELECT 'ticket_types' AS table_name, 'price_negative' AS rule, (SELECT count(*) FILTER (WHERE price < 0) FROM d_ticket_types)::BIGINT AS n_violations
UNION ALL SELECT 'ticket_types' AS table_name, 'price_does_not_fit' AS rule, (SELECT count(*) FILTER (WHERE price IS NOT NULL AND TRY_CAST(price AS DECIMAL(8,2)) IS NULL) FROM d_ticket_types)::BIGINT AS n_violations
UNION ALL SELECT 'ticket_types', 'type_name_not_unique', ((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM d_ticket_types WHERE type_name IS NOT NULL GROUP BY type_name HAVING count(*) > 1)))::BIGINT
UNION ALL SELECT 'artist_artworks' AS table_name, 'artist_unresolved' AS rule, (SELECT count(*) FILTER (WHERE an = 0) FROM r_artist_artworks)::BIGINT AS n_violations
UNION ALL SELECT 'artist_artworks' AS table_name, 'artist_ambiguous' AS rule, (SELECT count(*) FILTER (WHERE an > 1) FROM r_artist_artworks)::BIGINT AS n_violations
UNION ALL SELECT 'artist_artworks' AS table_name, 'artwork_unresolved' AS rule, (SELECT count(*) FILTER (WHERE wn = 0) FROM r_artist_artworks)::BIGINT AS n_violations
UNION ALL SELECT 'artist_artworks' AS table_name, 'artwork_ambiguous' AS rule, (SELECT count(*) FILTER (WHERE wn > 1) FROM r_artist_artworks)::BIGINT AS n_violations
UNION ALL SELECT 'artist_artworks', 'pair_not_unique', ((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM r_artist_artworks WHERE artist_id IS NOT NULL AND artwork_id IS NOT NULL GROUP BY artist_id, artwork_id HAVING count(*) > 1)))::BIGINT
UNION ALL SELECT 'exhibition_artworks' AS table_name, 'exhibition_unresolved' AS rule, (SELECT count(*) FILTER (WHERE en <> 1) FROM r_exhibition_artworks)::BIGINT AS n_violations
UNION ALL SELECT 'exhibition_artworks' AS table_name, 'artwork_unresolved' AS rule, (SELECT count(*) FILTER (WHERE wn <> 1) FROM r_exhibition_artworks)::BIGINT AS n_violations
UNION ALL SELECT 'exhibition_artworks', 'pair_not_unique', ((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM r_exhibition_artworks WHERE exhibition_id IS NOT NULL AND artwork_id IS NOT NULL GROUP BY exhibition_id, artwork_id HAVING count(*) > 1)))::BIGINT
UNION ALL SELECT 'exhibition_employees' AS table_name, 'exhibition_unresolved' AS rule, (SELECT count(*) FILTER (WHERE en <> 1) FROM r_exhibition_employees)::BIGINT AS n_violations
UNION ALL SELECT 'exhibition_employees' AS table_name, 'employee_unresolved' AS rule, (SELECT count(*) FILTER (WHERE mn <> 1) FROM r_exhibition_employees)::BIGINT AS n_violations
UNION ALL SELECT 'exhibition_employees' AS table_name, 'role_null' AS rule, (SELECT count(*) FILTER (WHERE role IS NULL) FROM r_exhibition_employees)::BIGINT AS n_violations
UNION ALL SELECT 'exhibition_employees' AS table_name, 'role_not_allowed' AS rule, (SELECT count(*) FILTER (WHERE role NOT IN ('curator', 'manager', 'guide')) FROM r_exhibition_employees)::BIGINT AS n_violations
UNION ALL SELECT 'exhibition_employees' AS table_name, 'role_too_long' AS rule, (SELECT count(*) FILTER (WHERE length(rtrim(role, ' ')) > 100) FROM r_exhibition_employees)::BIGINT AS n_violations
UNION ALL SELECT 'exhibition_employees', 'pair_not_unique', ((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM r_exhibition_employees WHERE exhibition_id IS NOT NULL AND employee_id IS NOT NULL GROUP BY exhibition_id, employee_id HAVING count(*) > 1)))::BIGINT
UNION ALL SELECT 'restorations' AS table_name, 'artwork_unresolved' AS rule, (SELECT count(*) FILTER (WHERE wn <> 1) FROM r_restorations)::BIGINT AS n_violations
UNION ALL SELECT 'restorations' AS table_name, 'restoration_date_floor' AS rule, (SELECT count(*) FILTER (WHERE restoration_date IS NULL OR restoration_date <= DATE '2026-01-01') FROM r_restorations)::BIGINT AS n_violations
UNION ALL SELECT 'restorations' AS table_name, 'cost_not_a_number' AS rule, (SELECT count(*) FILTER (WHERE cost IS NULL OR NOT regexp_matches(cost, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')) FROM r_restorations)::BIGINT AS n_violations
UNION ALL SELECT 'restorations' AS table_name, 'cost_does_not_fit' AS rule, (SELECT count(*) FILTER (WHERE regexp_matches(cost, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') AND c IS NULL) FROM r_restorations)::BIGINT AS n_violations
UNION ALL SELECT 'restorations' AS table_name, 'cost_negative' AS rule, (SELECT count(*) FILTER (WHERE c < 0) FROM r_restorations)::BIGINT AS n_violations
UNION ALL SELECT 'tickets' AS table_name, 'visitor_unresolved' AS rule, (SELECT count(*) FILTER (WHERE vn = 0) FROM r_tickets)::BIGINT AS n_violations
UNION ALL SELECT 'tickets' AS table_name, 'visitor_ambiguous' AS rule, (SELECT count(*) FILTER (WHERE vn > 1) FROM r_tickets)::BIGINT AS n_violations
UNION ALL SELECT 'tickets' AS table_name, 'type_unresolved' AS rule, (SELECT count(*) FILTER (WHERE tn = 0) FROM r_tickets)::BIGINT AS n_violations
UNION ALL SELECT 'tickets' AS table_name, 'type_ambiguous' AS rule, (SELECT count(*) FILTER (WHERE tn > 1) FROM r_tickets)::BIGINT AS n_violations
UNION ALL SELECT 'tickets' AS table_name, 'exhibition_unresolved' AS rule, (SELECT count(*) FILTER (WHERE en = 0) FROM r_tickets)::BIGINT AS n_violations
UNION ALL SELECT 'tickets' AS table_name, 'exhibition_ambiguous' AS rule, (SELECT count(*) FILTER (WHERE en > 1) FROM r_tickets)::BIGINT AS n_violations
UNION ALL SELECT 'tickets' AS table_name, 'visit_date_invalid' AS rule, (SELECT count(*) FILTER (WHERE visit IS NULL) FROM r_tickets)::BIGINT AS n_violations
UNION ALL SELECT 'tickets' AS table_name, 'visit_date_too_early' AS rule, (SELECT count(*) FILTER (WHERE visit <= DATE '2026-01-01') FROM r_tickets)::BIGINT AS n_violations),
v AS (SELECT table_name, sum(n_violations) AS v FROM report GROUP BY table_name),
land AS (
  SELECT 'artists' AS table_name, count(*) AS n FROM d_artists
  UNION ALL SELECT 'artworks', count(*) FROM d_artworks
  UNION ALL SELECT 'exhibitions', count(*) FROM d_exhibitions
  UNION ALL SELECT 'employees', count(*) FROM d_employees
  UNION ALL SELECT 'visitors', count(*) FROM d_visitors
  UNION ALL SELECT 'ticket_types', count(*) FROM d_ticket_types
  UNION ALL SELECT 'artist_artworks', count(*) FROM (SELECT DISTINCT * FROM artist_artworks)
  UNION ALL SELECT 'exhibition_artworks', count(*) FROM (SELECT DISTINCT * FROM exhibition_artworks)
  UNION ALL SELECT 'exhibition_employees', count(*) FROM (SELECT DISTINCT * FROM exhibition_employees)
  UNION ALL SELECT 'restorations', count(*) FROM (SELECT DISTINCT * FROM restorations)
  UNION ALL SELECT 'tickets', count(DISTINCT ticket_ref) FROM tickets),
parents(table_name, parent) AS (VALUES ('artist_artworks', 'artists'), ('artist_artworks', 'artworks'),
  ('exhibition_artworks', 'exhibitions'), ('exhibition_artworks', 'artworks'), ('exhibition_employees', 'exhibitions'),
  ('exhibition_employees', 'employees'), ('restorations', 'artworks'), ('tickets', 'visitors'),
  ('tickets', 'ticket_types'), ('tickets', 'exhibitions')),
blocked AS (SELECT DISTINCT p.table_name FROM parents p JOIN v ON v.table_name = p.parent WHERE v.v > 0)
SELECT l.table_name, l.n::BIGINT AS landing_rows, v.v::BIGINT AS violations,
       (CASE WHEN v.v = 0 AND l.table_name NOT IN (SELECT table_name FROM blocked) THEN l.n ELSE 0 END)::BIGINT AS written_rows
FROM land l JOIN v ON v.table_name = l.table_name
