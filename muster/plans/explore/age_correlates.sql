WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
),
numbers AS (
    SELECT
        split,
        passenger_id,
        unnest(['survived', 'pclass', 'age', 'sibsp', 'parch', 'fare']) AS feature,
        unnest([survived, pclass, age, sibsp, parch, fare]) AS value
    FROM passengers
),
pairs AS (
    SELECT
        l.feature AS feature_a,
        r.feature AS feature_b,
        if(r.value IS NULL, NULL, l.value) AS a,
        if(l.value IS NULL, NULL, r.value) AS b
    FROM numbers l
    JOIN numbers r USING (passenger_id)
    WHERE l.feature = 'age' AND r.feature <> 'age'
),
partners AS (
    SELECT
        feature_b AS feature,
        if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS correlation
    FROM pairs
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature)::INT AS place
FROM partners
