SELECT
    passenger_id,
    row_number() OVER (ORDER BY ticket, cabin DESC NULLS LAST, passenger_id) AS sort_position,
    ticket,
    cabin,
    full_name
FROM passengers_train
