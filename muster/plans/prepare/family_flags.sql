WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
),
derived AS (
    SELECT
        *,
        sibsp + parch + 1 AS family_size,
        string_split(string_split(full_name, ', ')[2], '. ')[1] AS title
    FROM passengers
)
SELECT
    split,
    passenger_id,
    family_size,
    1 + (family_size > 1)::INT + (family_size > 4)::INT + (family_size > 6)::INT AS size_band,
    ['Alone', 'Small', 'Medium', 'Large'][size_band] AS band_name,
    if(title = 'Mrs', 1, 0) AS is_married,
    if(sex = 'male', 1, 0) AS is_male,
    if(sex = 'female' OR title = 'Master', 1, 0) AS is_woman_or_boy
FROM derived
