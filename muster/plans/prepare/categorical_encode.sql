WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
),
levels AS (
    SELECT
        list(DISTINCT pclass ORDER BY pclass) FILTER (pclass NOTNULL) AS pclass_levels,
        list(DISTINCT sex ORDER BY sex) FILTER (sex NOTNULL) AS sex_levels,
        list(DISTINCT sibsp ORDER BY sibsp) FILTER (sibsp NOTNULL) AS sibsp_levels,
        list(DISTINCT embarked ORDER BY embarked) FILTER (embarked NOTNULL) AS embarked_levels,
        list(DISTINCT ticket ORDER BY ticket) FILTER (ticket NOTNULL) AS ticket_levels
    FROM passengers
    WHERE split = 'train'
),
accepted AS (
    SELECT if(len(COLUMNS(*)) > 20, NULL, coalesce(COLUMNS(*), [])) AS '\0'
    FROM levels
)
SELECT
    split,
    passenger_id,
    if(pclass_levels IS NULL, NULL, coalesce(list_position(pclass_levels, pclass), 0) - 1)
        AS pclass_code,
    if(sex_levels IS NULL, NULL, coalesce(list_position(sex_levels, sex), 0) - 1)
        AS sex_code,
    if(sibsp_levels IS NULL, NULL, coalesce(list_position(sibsp_levels, sibsp), 0) - 1)
        AS sibsp_code,
    if(embarked_levels IS NULL, NULL, coalesce(list_position(embarked_levels, embarked), 0) - 1)
        AS embarked_code,
    if(ticket_levels IS NULL, NULL, coalesce(list_position(ticket_levels, ticket), 0) - 1)
        AS ticket_code
FROM passengers, accepted
