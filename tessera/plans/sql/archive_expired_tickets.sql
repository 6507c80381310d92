WITH p_visitors AS (
  SELECT row_number() OVER (ORDER BY registered_at ASC NULLS FIRST, email ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, phone ASC NULLS FIRST)::BIGINT AS visitor_id,
         CASE WHEN length(first_name) > 100 AND length(rtrim(first_name, ' ')) <= 100 THEN substr(first_name, 1, 100) ELSE first_name END AS first_name, CASE WHEN length(last_name) > 100 AND length(rtrim(last_name, ' ')) <= 100 THEN substr(last_name, 1, 100) ELSE last_name END AS last_name, CASE WHEN length(email) > 150 AND length(rtrim(email, ' ')) <= 150 THEN substr(email, 1, 150) ELSE email END AS email,
         CASE WHEN length(phone) > 30 AND length(rtrim(phone, ' ')) <= 30 THEN substr(phone, 1, 30) ELSE phone END AS phone
  FROM (SELECT DISTINCT * FROM visitors)),
p_ticket_types AS (
  SELECT row_number() OVER (ORDER BY listed_at ASC NULLS FIRST, type_name ASC NULLS FIRST)::BIGINT AS ticket_type_id,
         CASE WHEN length(type_name) > 50 AND length(rtrim(type_name, ' ')) <= 50 THEN substr(type_name, 1, 50) ELSE type_name END AS type_name, TRY_CAST(price AS DECIMAL(8,2)) AS price
  FROM (SELECT DISTINCT * FROM ticket_types)),
p_exhibitions AS (
  SELECT row_number() OVER (ORDER BY start_date ASC NULLS FIRST, title ASC NULLS FIRST, end_date ASC NULLS FIRST, description ASC NULLS FIRST)::BIGINT AS exhibition_id,
         CASE WHEN length(title) > 200 AND length(rtrim(title, ' ')) <= 200 THEN substr(title, 1, 200) ELSE title END AS title, start_date, end_date, description
  FROM (SELECT DISTINCT * FROM exhibitions)),
iv AS (SELECT email AS k, count(*) AS n, CASE WHEN count(*) = 1 THEN min(visitor_id) END AS id FROM p_visitors WHERE email IS NOT NULL AND TRUE GROUP BY email),
it AS (SELECT type_name AS k, count(*) AS n, CASE WHEN count(*) = 1 THEN min(ticket_type_id) END AS id FROM p_ticket_types WHERE type_name IS NOT NULL AND TRUE GROUP BY type_name),
ie AS (SELECT title AS k, count(*) AS n, CASE WHEN count(*) = 1 THEN min(exhibition_id) END AS id FROM p_exhibitions WHERE title IS NOT NULL AND TRUE GROUP BY title),
sales AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ticket_ref ORDER BY received_at, visitor_email NULLS FIRST,
                 type_name NULLS FIRST, exhibition_title NULLS FIRST, visit_date NULLS FIRST, purchase_ts NULLS FIRST) AS rn
                 FROM tickets) WHERE rn = 1),
p_tickets AS (
  SELECT row_number() OVER (ORDER BY s.received_at, s.ticket_ref)::BIGINT AS ticket_id, s.ticket_ref,
       iv.id AS visitor_id, it.id AS ticket_type_id, ie.id AS exhibition_id,
       coalesce(s.purchase_ts, TIMESTAMP '2026-01-01 00:00:00') AS purchase_date,
       CASE WHEN regexp_full_match(s.visit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(s.visit_date AS DATE) END AS visit_date
  FROM sales s LEFT JOIN iv ON iv.k = s.visitor_email LEFT JOIN it ON it.k = s.type_name LEFT JOIN ie ON ie.k = s.exhibition_title)
SELECT t.*, DATE '2027-01-01' AS archived_as_of FROM p_tickets t WHERE t.exhibition_id IN (SELECT exhibition_id FROM p_exhibitions WHERE end_date < DATE '2027-01-01')
