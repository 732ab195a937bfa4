WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
),
answers AS (
    SELECT full_name, if(isnan(age), NULL, age) AS age, min(survived) AS survived
    FROM outcome_register
    GROUP BY 1, 2
    HAVING count(DISTINCT survived) = 1
),
labelled AS (
    SELECT p.*, if(split = 'train', p.survived, a.survived) AS label
    FROM passengers p
    LEFT JOIN answers a
        ON a.full_name = p.full_name AND a.age IS NOT DISTINCT FROM if(isnan(p.age), NULL, p.age)
),
melted AS (
    SELECT
        split,
        passenger_id,
        label,
        unnest(range(5)) AS place,
        unnest([
            'pclass', 'sex', 'sibsp', 'parch', 'embarked'
        ]) AS feature,
        unnest([
            pclass::VARCHAR, sex::VARCHAR, sibsp::VARCHAR, parch::VARCHAR,
            embarked::VARCHAR
        ]) AS level_text
    FROM labelled
)
SELECT
    a.split,
    a.feature AS feature_a,
    b.feature AS feature_b,
    a.level_text AS level_a,
    b.level_text AS level_b,
    count(a.label) AS n_labelled,
    avg(a.label) AS survival_rate
FROM melted a
JOIN melted b ON a.passenger_id = b.passenger_id AND a.place < b.place
WHERE a.level_text IS NOT NULL AND b.level_text IS NOT NULL
GROUP BY ALL
