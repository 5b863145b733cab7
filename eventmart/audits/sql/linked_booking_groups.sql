WITH RECURSIVE mentions AS (SELECT DISTINCT event_id, booking_id FROM valid),
links AS (
    SELECT DISTINCT one.booking_id AS here, other.booking_id AS there
    FROM mentions AS one JOIN mentions AS other USING (event_id)
    WHERE one.booking_id <> other.booking_id
),
reached (booking_id, fellow) AS (
    SELECT here, there FROM links
    UNION
    SELECT booking_id, there FROM reached JOIN links ON here = fellow
)
SELECT booking_id, min(fellow) AS group_id, count(*) AS group_size
FROM reached
GROUP BY booking_id
