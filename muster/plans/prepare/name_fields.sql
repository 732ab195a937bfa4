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
    string_split(full_name, ', ')[1] AS last_name,
    string_split(string_split(full_name, ', ')[2], '. ')[1] AS honorific,
    if(contains(full_name, ','), regexp_replace(full_name, ',[^,]*$', ''), NULL) AS pattern_surname,
    nullif(regexp_extract(full_name, ',[\t-\r\x{85}\pZ]([\pL\pN_]+)', 1), '') AS pattern_title,
    regexp_replace(
        regexp_replace(regexp_extract(full_name, '^[^(,]*'), '[[:punct:]]', '', 'g'),
        '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
    ) AS family
FROM passengers
