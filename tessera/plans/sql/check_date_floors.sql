SELECT 'restorations' AS table_name, 'restoration_date' AS rule,
       count(*) FILTER (WHERE restoration_date <= DATE '2026-01-01')::BIGINT AS n_violations FROM restorations
UNION ALL SELECT 'exhibitions', 'start_date', count(*) FILTER (WHERE start_date <= DATE '2026-01-01') FROM exhibitions
UNION ALL SELECT 'tickets', 'visit_date', count(*) FILTER (WHERE
    CASE WHEN regexp_full_match(visit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(visit_date AS DATE) END <= DATE '2026-01-01')
FROM tickets
