SELECT CAST(received_at AS DATE) AS arrival_day, count(*)::BIGINT AS n_late,
       max(epoch_us(received_at) - epoch_us(purchase_ts)) / 3600000000.0 AS max_delay_hours
FROM tickets WHERE purchase_ts IS NOT NULL AND received_at - purchase_ts > INTERVAL 2 DAY GROUP BY 1
