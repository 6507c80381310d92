SELECT cost, CASE WHEN NOT regexp_matches(cost, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN 'not a number' ELSE 'overflow' END AS problem,
       count(*)::BIGINT AS n_rows
FROM restorations WHERE cost IS NOT NULL AND CASE WHEN regexp_matches(cost, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(cost) AS DECIMAL(10,2)) END IS NULL GROUP BY cost
