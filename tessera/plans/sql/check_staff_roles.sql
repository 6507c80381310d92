SELECT role, count(*)::BIGINT AS n_rows FROM exhibition_employees
WHERE role IS NULL OR role NOT IN ('curator', 'manager', 'guide') GROUP BY role
