WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
),
fares AS (
    SELECT
        pclass,
        parch,
        sibsp,
        (quantile_disc(fare, 0.5) - quantile_disc(-fare, 0.5)) / 2 AS median_fare
    FROM passengers
    WHERE split = 'train'
    GROUP BY ALL
)
SELECT split, passenger_id, median_fare, coalesce(fare, median_fare) AS fare
FROM passengers
LEFT JOIN fares USING (pclass, parch, sibsp)
