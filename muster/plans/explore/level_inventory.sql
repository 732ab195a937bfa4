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
),
melted AS (
    SELECT
        split,
        unnest([
            'pclass', 'sex', 'sibsp', 'parch', 'embarked', 'cabin', 'title'
        ]) AS feature,
        unnest([
            pclass::VARCHAR, sex::VARCHAR, sibsp::VARCHAR, parch::VARCHAR,
            embarked::VARCHAR, cabin::VARCHAR, title::VARCHAR
        ]) AS level_text
    FROM titled
),
levels AS (
    SELECT
        feature,
        level_text,
        count(*) FILTER (split = 'train') AS n_train,
        count(*) FILTER (split = 'test') AS n_test
    FROM melted
    WHERE level_text IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    if(n_train = 0, 'test_only', if(n_test = 0, 'train_only', 'both')) AS presence,
    count(nullif(n_train, 0)) OVER (PARTITION BY feature) AS n_train_levels
FROM levels
