WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
)
SELECT
    split,
    passenger_id,
    coalesce(p.cabin, '') AS cabin,
    replace(coalesce(p.cabin[1], ''), 'T', 'A') AS deck_letter,
    CASE
        WHEN cabin[1] IN ('A', 'B', 'C', 'T') THEN 'ABC'
        WHEN cabin[1] IN ('D', 'E') THEN 'DE'
        WHEN cabin[1] IN ('F', 'G') THEN 'FG'
        ELSE 'M'
    END AS deck_group
FROM passengers p
