SELECT 'restorations' AS table_name, 'cost' AS rule, count(*) FILTER (WHERE CASE WHEN regexp_matches(cost, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(cost) AS DECIMAL(10,2)) END < 0)::BIGINT AS n_violations FROM restorations
UNION ALL SELECT 'ticket_types', 'price', count(*) FILTER (WHERE price < 0) FROM ticket_types
