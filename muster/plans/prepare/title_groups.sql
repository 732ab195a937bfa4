WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
),
titled AS (
    SELECT *, string_split(string_split(full_name, ', ')[2], '. ')[1] AS title
    FROM passengers
)
SELECT
    split,
    passenger_id,
    title,
    CASE
        WHEN title IN ('Miss', 'Mrs', 'Lady', 'Mlle', 'the Countess') THEN 'woman'
        WHEN title = 'Master' THEN 'boy'
        ELSE 'man'
    END AS recipe_group,
    CASE
        WHEN title IN ('Capt', 'Don', 'Major', 'Col', 'Rev', 'Dr', 'Sir', 'Mr', 'Jonkheer')
            THEN 'man'
        WHEN title = 'Master' THEN 'boy'
        ELSE 'woman'
    END AS rule_group,
    CASE
        WHEN title IN ('Miss', 'Mrs', 'Ms', 'Mlle', 'Lady', 'Mme', 'the Countess', 'Dona')
            THEN 'Miss/Mrs/Ms'
        WHEN title IN ('Dr', 'Col', 'Major', 'Jonkheer', 'Capt', 'Sir', 'Don', 'Rev')
            THEN 'Dr/Military/Noble/Clergy'
        ELSE title
    END AS pooled_group
FROM titled
