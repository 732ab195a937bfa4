WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
),
fare_cuts AS (
    SELECT DISTINCT v[(len(v) * i + 9) // 10] AS cut
    FROM range(1, 10) steps(i), (
        SELECT list(fare ORDER BY fare) AS v
        FROM passengers
        WHERE split = 'train' AND fare IS NOT NULL
    )
),
age_cuts AS (
    SELECT DISTINCT v[(len(v) * i + 9) // 10] AS cut
    FROM range(1, 10) steps(i), (
        SELECT list(age ORDER BY age) AS v
        FROM passengers
        WHERE split = 'train' AND age IS NOT NULL
    )
)
SELECT
    split,
    passenger_id,
    if(fare IS NULL, -1, (SELECT count(*) FROM fare_cuts WHERE cut < fare))::INT AS fare_bin,
    if(age IS NULL, -1, (SELECT count(*) FROM age_cuts WHERE cut < age))::INT AS age_bin
FROM passengers
