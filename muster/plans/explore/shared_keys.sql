WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
),
keyed AS (
    SELECT
        *,
        regexp_replace(
            regexp_replace(regexp_extract(full_name, '^[^(,]*'), '[[:punct:]]', '', 'g'),
            '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
        ) AS family
    FROM passengers
)
SELECT
    key_kind,
    key_value,
    count(*) FILTER (split = 'train') AS n_train,
    count(*) FILTER (split = 'test') AS n_test
FROM keyed UNPIVOT (key_value FOR key_kind IN (family, ticket))
GROUP BY key_kind, key_value
HAVING n_train > 0 AND n_test > 0
