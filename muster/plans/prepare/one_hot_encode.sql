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
        passenger_id,
        unnest([
            'pclass', 'sex', 'embarked', 'deck'
        ]) AS feature,
        unnest([
            pclass::VARCHAR, sex::VARCHAR, embarked::VARCHAR, deck::VARCHAR
        ]) AS level_text
    FROM derived
),
indicators AS (
    SELECT
        feature,
        level_text AS level,
        feature || '_' || row_number() OVER (PARTITION BY feature ORDER BY level_text) AS name
    FROM melted
    WHERE split = 'train' AND level_text IS NOT NULL
    GROUP BY feature, level_text
)
SELECT passenger_id, name AS indicator_name, if(level_text = level, 1, 0) AS flag
FROM melted
JOIN indicators USING (feature)
WHERE split = 'test'
