SELECT employee_email, role, count(DISTINCT exhibition_title)::BIGINT AS n_exhibitions FROM exhibition_employees GROUP BY employee_email, role
