WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
),
scales AS (
    SELECT
        avg(COLUMNS(*)) AS '\0_mean',
        if(min(COLUMNS(*)) < max(COLUMNS(*)), stddev_samp(COLUMNS(*)), NULL) AS '\0_std'
    FROM (SELECT pclass, age, sibsp, parch, fare FROM passengers WHERE split = 'train')
)
SELECT
    split,
    passenger_id,
    survived,
    coalesce((pclass - pclass_mean) / pclass_std, pclass - pclass) AS pclass,
    sex,
    coalesce((age - age_mean) / age_std, age - age) AS age,
    coalesce((sibsp - sibsp_mean) / sibsp_std, sibsp - sibsp) AS sibsp,
    coalesce((parch - parch_mean) / parch_std, parch - parch) AS parch,
    coalesce((fare - fare_mean) / fare_std, fare - fare) AS fare
FROM passengers, scales
