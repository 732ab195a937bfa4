SELECT
    CASE
        WHEN sibsp + parch = 0 THEN 'Alone'
        WHEN sibsp + parch BETWEEN 1 AND 3 THEN 'Small'
        WHEN sibsp + parch BETWEEN 4 AND 5 THEN 'Medium'
        ELSE 'Large'
    END AS band_name,
    count(*) FILTER (survived = 0) AS n_died,
    count(*) FILTER (survived = 1) AS n_survived,
    avg(survived) AS survival_rate
FROM passengers_train
GROUP BY band_name
