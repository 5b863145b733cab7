SELECT
    _ingestion_date,
    rule_name,
    count(*) AS received_rows,
    count(*) FILTER (list_contains(string_split(failed_rules, ','), rule_name)) AS failed_rows,
    count(*) FILTER (failed_rules = rule_name) AS sole_failures,
    failed_rows / received_rows AS failure_rate
FROM (
    SELECT
        *,
        unnest([
            'event_id_required', 'booking_id_required', 'valid_event_type',
            'event_timestamp_required', 'departure_date_required', 'valid_departure_airport',
            'valid_arrival_airport', 'different_airports', 'positive_passenger_count',
            'non_negative_amount', 'currency_is_eur'
        ]) AS rule_name
    FROM checked
)
GROUP BY _ingestion_date, rule_name
