SELECT ticket_ref, count(*)::BIGINT AS n_rows,
       count(DISTINCT (visitor_email, type_name, exhibition_title, visit_date, purchase_ts))::BIGINT AS n_versions
FROM tickets GROUP BY ticket_ref HAVING count(*) >= 2
