WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
),
fares AS (
    SELECT
        pclass,
        parch,
        sibsp,
        (quantile_disc(fare, 0.5) - quantile_disc(-fare, 0.5)) / 2 AS median_fare
    FROM passengers
    WHERE split = 'train'
    GROUP BY ALL
),
named AS (
    SELECT *, string_split(full_name, ', ')[1] AS last_name
    FROM passengers
),
ports AS (
    SELECT list(DISTINCT coalesce(embarked, 'S') ORDER BY coalesce(embarked, 'S')) AS levels
    FROM passengers_train
)
SELECT
    passenger_id,
    coalesce(list_position((FROM ports), coalesce(embarked, 'S')), 0) - 1 AS embarked_code,
    coalesce(fare, median_fare) AS fare,
    nullif(count(survived) OVER (PARTITION BY last_name), 0) AS last_name_freq,
    CASE WHEN count(survived) OVER same_ticket > 1 THEN
        sum(survived) OVER same_ticket / (count(survived) OVER same_ticket + 1)
    END AS ticket_rate
FROM named
LEFT JOIN fares USING (pclass, parch, sibsp)
WINDOW same_ticket AS (PARTITION BY ticket)
QUALIFY split = 'test'
