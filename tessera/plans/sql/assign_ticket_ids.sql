SELECT ticket_ref, received_at, row_number() OVER (ORDER BY received_at, ticket_ref)::BIGINT AS ticket_id
FROM (SELECT ticket_ref, min(received_at) AS received_at FROM tickets GROUP BY ticket_ref)
