WITH ev AS (
  SELECT DISTINCT log_id, ts, grantee, object_name AS role, command = 'GRANT' AS is_grant
  FROM access_log WHERE object_kind = 'role' AND command IN ('GRANT', 'REVOKE')),
marked AS (
  SELECT *, lag(is_grant) OVER (PARTITION BY grantee, role ORDER BY ts, log_id) AS prev FROM ev)
SELECT s.grantee, s.role, s.ts AS granted_at,
       (SELECT min(r.ts) FROM ev r WHERE r.grantee = s.grantee AND r.role = s.role AND NOT r.is_grant
          AND (r.ts > s.ts OR (r.ts = s.ts AND r.log_id > s.log_id))) AS revoked_at
FROM marked s WHERE s.is_grant AND (s.prev IS NULL OR NOT s.prev)
