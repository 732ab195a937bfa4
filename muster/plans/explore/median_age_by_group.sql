WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
)
SELECT
    coalesce(p.sex, 'all') AS sex,
    coalesce(p.pclass, 0) AS pclass,
    count(*) AS n_rows,
    count(age) AS n_known,
    median(age) AS median_age,
    avg(age) AS mean_age,
    stddev_samp(age) AS std_age
FROM passengers p
GROUP BY GROUPING SETS ((p.sex, p.pclass), ())
