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
        * REPLACE (coalesce(embarked, 'S') AS embarked),
        sibsp + parch + 1 AS family_size,
        count(*) OVER (PARTITION BY ticket) AS ticket_frequency,
        CASE
            WHEN cabin[1] IN ('A', 'B', 'C', 'T') THEN 'ABC'
            WHEN cabin[1] IN ('D', 'E') THEN 'DE'
            WHEN cabin[1] IN ('F', 'G') THEN 'FG'
            ELSE 'M'
        END AS deck
    FROM passengers
),
melted AS (
    SELECT
        split,
        survived,
        unnest([
            'embarked', 'parch', 'pclass', 'sex', 'sibsp', 'family_size',
            'ticket_frequency', 'deck'
        ]) AS feature,
        unnest([
            embarked::VARCHAR, parch::VARCHAR, pclass::VARCHAR, sex::VARCHAR,
            sibsp::VARCHAR, family_size::VARCHAR, ticket_frequency::VARCHAR,
            deck::VARCHAR
        ]) AS level_text
    FROM derived
)
SELECT feature, level_text, survived, count(*) AS n_rows
FROM melted
WHERE split = 'train'
GROUP BY ALL
