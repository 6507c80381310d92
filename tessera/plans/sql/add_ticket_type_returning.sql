WITH p_ticket_types AS (
  SELECT row_number() OVER (ORDER BY listed_at ASC NULLS FIRST, type_name ASC NULLS FIRST)::BIGINT AS ticket_type_id,
         CASE WHEN length(type_name) > 50 AND length(rtrim(type_name, ' ')) <= 50 THEN substr(type_name, 1, 50) ELSE type_name END AS type_name, TRY_CAST(price AS DECIMAL(8,2)) AS price
  FROM (SELECT DISTINCT * FROM ticket_types))
SELECT (coalesce(max(ticket_type_id), 0) + 1)::BIGINT AS ticket_type_id, 'evening_pass' AS type_name, 1900.00::DECIMAL(8,2) AS price
FROM p_ticket_types HAVING count(*) FILTER (WHERE type_name = 'evening_pass') = 0
