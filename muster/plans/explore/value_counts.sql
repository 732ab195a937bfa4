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
),
melted AS (
    SELECT
        unnest([
            'survived', 'pclass', 'sex', 'embarked', 'family_size', 'title'
        ]) AS feature,
        unnest([
            survived::VARCHAR, pclass::VARCHAR, sex::VARCHAR, embarked::VARCHAR,
            family_size::VARCHAR, title::VARCHAR
        ]) AS level_text
    FROM derived
)
SELECT
    feature,
    level_text,
    count(*) AS n_rows,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY feature) AS pct
FROM melted
WHERE level_text IS NOT NULL
GROUP BY feature, level_text
