SELECT
    fresh.booking_id,
    if(count(held.booking_id) = 0, 'INSERT', 'UPDATE') AS change_type,
    count(held.booking_id) AS stored_rows,
    fresh.current_event_id,
    fresh.booking_status,
    coalesce(sum(held.amount) FILTER (held.booking_status = 'ACTIVE'), 0)::DECIMAL(20, 2)
        AS old_revenue,
    if(fresh.booking_status = 'ACTIVE', fresh.amount, 0)::DECIMAL(20, 2) AS new_revenue,
    coalesce(bool_or(held.event_timestamp > fresh.event_timestamp), false) AS moves_back
FROM new_facts AS fresh
LEFT JOIN fact_booking AS held ON held.booking_id = fresh.booking_id
GROUP BY fresh.booking_id, fresh.current_event_id, fresh.booking_status, fresh.amount
HAVING bool_or(fresh IS DISTINCT FROM held)
