WITH v AS (
  SELECT 'artists' AS table_name, 'birth_date' AS column_name, birth_date AS value FROM artists
  UNION ALL SELECT 'artists', 'death_date', death_date FROM artists
  UNION ALL SELECT 'tickets', 'visit_date', visit_date FROM tickets)
SELECT table_name, column_name, value, count(*)::BIGINT AS n_rows FROM v
WHERE value IS NOT NULL AND NOT coalesce(regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(value AS DATE) IS NOT NULL, false)
GROUP BY ALL
