WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
)
SELECT
    split,
    passenger_id,
    if(sex ISNULL, NULL, dense_rank() OVER (ORDER BY sex NULLS LAST) - 1)
        AS sex_code,
    if(embarked ISNULL, NULL, dense_rank() OVER (ORDER BY embarked NULLS LAST) - 1)
        AS embarked_code,
    if(ticket ISNULL, NULL, dense_rank() OVER (ORDER BY ticket NULLS LAST) - 1)
        AS ticket_code,
    if(cabin ISNULL, NULL, dense_rank() OVER (ORDER BY cabin NULLS LAST) - 1)
        AS cabin_code
FROM passengers
