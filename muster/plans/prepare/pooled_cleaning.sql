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
    survived,
    pclass,
    full_name,
    sex,
    coalesce(age, median(age) OVER (PARTITION BY sex, pclass)) AS age,
    sibsp,
    parch,
    ticket,
    coalesce(fare, median(fare) FILTER (pclass = 3 AND parch = 0 AND sibsp = 0) OVER ()) AS fare,
    CASE
        WHEN cabin[1] IN ('A', 'B', 'C', 'T') THEN 'ABC'
        WHEN cabin[1] IN ('D', 'E') THEN 'DE'
        WHEN cabin[1] IN ('F', 'G') THEN 'FG'
        ELSE 'M'
    END AS deck,
    coalesce(embarked, 'S') AS embarked
FROM passengers
