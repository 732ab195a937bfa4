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
    CASE WHEN fare NOTNULL THEN 'embarked' WHEN embarked NOTNULL THEN 'fare' ELSE 'both' END AS gap,
    pclass,
    full_name,
    ticket,
    fare,
    embarked
FROM passengers
WHERE fare IS NULL OR embarked IS NULL
