WITH log AS (SELECT DISTINCT ON (log_id) * FROM access_log),
tabs AS (SELECT schema_name, object_name AS table_name, arg_min(ts, (ts, log_id)) AS cts, arg_min(log_id, (ts, log_id)) AS cid
         FROM log WHERE command = 'CREATE TABLE' GROUP BY ALL),
g AS (SELECT grantee, schema_name, unnest(privileges) AS privilege, ts, log_id FROM log
      WHERE command = 'GRANT' AND object_kind = 'all_tables')
SELECT g.grantee, g.schema_name, t.table_name, g.privilege, min(g.ts) AS granted_at
FROM g JOIN tabs t ON t.schema_name = g.schema_name AND (t.cts < g.ts OR (t.cts = g.ts AND t.cid < g.log_id))
GROUP BY ALL
