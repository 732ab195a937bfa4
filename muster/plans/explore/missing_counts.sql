WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
),
layout AS (
    SELECT *
    FROM (VALUES ('train'), ('test')) splits(split), (
        VALUES
            ('passenger_id', 'bigint'), ('survived', 'int'), ('pclass', 'int'),
            ('full_name', 'string'), ('sex', 'string'), ('age', 'double'), ('sibsp', 'int'),
            ('parch', 'int'), ('ticket', 'string'), ('fare', 'double'), ('cabin', 'string'),
            ('embarked', 'string')
    ) fields(feature, data_type)
    WHERE split = 'train' OR feature <> 'survived'
),
melted AS (
    SELECT
        split,
        unnest([
            'passenger_id', 'survived', 'pclass', 'full_name', 'sex', 'age',
            'sibsp', 'parch', 'ticket', 'fare', 'cabin', 'embarked'
        ]) AS feature,
        unnest([
            passenger_id::VARCHAR, survived::VARCHAR, pclass::VARCHAR,
            full_name::VARCHAR, sex::VARCHAR, age::VARCHAR, sibsp::VARCHAR,
            parch::VARCHAR, ticket::VARCHAR, fare::VARCHAR, cabin::VARCHAR,
            embarked::VARCHAR
        ]) AS level_text
    FROM passengers
)
SELECT
    layout.split,
    layout.feature AS column_name,
    count(melted.split) - count(level_text) AS n_missing,
    (count(melted.split) - count(level_text)) / nullif(count(melted.split), 0) AS missing_share
FROM layout
LEFT JOIN melted USING (split, feature)
GROUP BY ALL
