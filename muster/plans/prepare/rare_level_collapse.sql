WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
),
named AS (
    SELECT *, string_split(full_name, ', ')[1] AS last_name
    FROM passengers
)
SELECT
    split,
    passenger_id,
    last_name,
    nullif(count(*) FILTER (split = 'train') OVER (PARTITION BY last_name), 0) AS last_name_freq,
    if(last_name_freq = 1, 'noGroup', last_name) AS last_name_clean
FROM named
