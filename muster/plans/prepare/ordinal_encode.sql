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
derived AS (
    SELECT
        * REPLACE (coalesce(embarked, 'S') AS embarked),
        CASE
            WHEN title IN ('Miss', 'Mrs', 'Lady', 'Mlle', 'the Countess') THEN 'woman'
            WHEN title = 'Master' THEN 'boy'
            ELSE 'man'
        END AS title_group,
        CASE
            WHEN cabin[1] IN ('A', 'B', 'C', 'T') THEN 'ABC'
            WHEN cabin[1] IN ('D', 'E') THEN 'DE'
            WHEN cabin[1] IN ('F', 'G') THEN 'FG'
            ELSE 'M'
        END AS deck_group
    FROM titled
),
levels AS (
    SELECT
        list(DISTINCT sex ORDER BY sex) FILTER (sex NOTNULL) AS sex_levels,
        list(DISTINCT embarked ORDER BY embarked) FILTER (embarked NOTNULL) AS embarked_levels,
        list(DISTINCT title_group ORDER BY title_group) FILTER (title_group NOTNULL)
            AS title_group_levels,
        list(DISTINCT deck_group ORDER BY deck_group) FILTER (deck_group NOTNULL)
            AS deck_group_levels
    FROM derived
    WHERE split = 'train'
)
SELECT
    split,
    passenger_id,
    coalesce(list_position(sex_levels, sex), 0) - 1 AS sex,
    coalesce(list_position(embarked_levels, embarked), 0) - 1 AS embarked,
    coalesce(list_position(title_group_levels, title_group), 0) - 1 AS title_group,
    coalesce(list_position(deck_group_levels, deck_group), 0) - 1 AS deck_group
FROM derived, levels
