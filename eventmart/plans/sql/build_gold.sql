SELECT new_facts.* FROM new_facts LEFT JOIN fact_booking USING (booking_id)
UNION ALL
SELECT * FROM fact_booking ANTI JOIN new_facts USING (booking_id)
