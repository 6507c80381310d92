WITH r AS (SELECT artwork_title, CASE WHEN regexp_matches(cost, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(cost) AS DECIMAL(10,2)) END AS c FROM (SELECT DISTINCT * FROM restorations)),
s AS (SELECT DISTINCT exhibition_title, artwork_title FROM exhibition_artworks)
SELECT s.exhibition_title, count(*)::BIGINT AS n_restorations, sum(r.c)::DECIMAL(22,2) AS spend
FROM s JOIN r ON r.artwork_title = s.artwork_title WHERE r.c IS NOT NULL GROUP BY s.exhibition_title
