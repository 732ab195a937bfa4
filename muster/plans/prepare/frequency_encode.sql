WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
),
named AS (
    SELECT
        *,
        if(contains(full_name, ','), regexp_replace(full_name, ',[^,]*$', ''), NULL) AS surname
    FROM passengers
)
SELECT
    split,
    passenger_id,
    count(*) OVER (PARTITION BY ticket) AS ticket_frequency,
    nullif(count(surname) OVER (PARTITION BY surname), 0) AS surname_frequency
FROM named
