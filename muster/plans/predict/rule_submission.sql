WITH titled AS (
    SELECT *, string_split(string_split(full_name, ', ')[2], '. ')[1] AS title
    FROM passengers_test
)
SELECT passenger_id, if((sex = 'female' AND age <= 18) OR title = 'Master', 1, 0) AS survived
FROM titled
