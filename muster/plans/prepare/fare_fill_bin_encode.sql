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
filled AS (
    SELECT split, passenger_id, coalesce(fare, median_fare) AS fare
    FROM passengers
    LEFT JOIN fares USING (pclass, parch, sibsp)
),
fare_cuts AS (
    SELECT DISTINCT v[(len(v) * i + 9) // 10] AS cut
    FROM range(1, 10) steps(i), (
        SELECT list(fare ORDER BY fare) AS v
        FROM filled
        WHERE split = 'train' AND fare IS NOT NULL
    )
),
binned AS (
    SELECT
        *,
        if(fare IS NULL, -1, (SELECT count(*) FROM fare_cuts WHERE cut < fare))::INT AS fare_bin
    FROM filled
),
codes AS (
    SELECT fare_bin, row_number() OVER (ORDER BY fare_bin) - 1 AS code
    FROM binned
    WHERE split = 'train'
    GROUP BY fare_bin
)
SELECT binned.*, coalesce(code, -1)::INT AS fare_code
FROM binned
LEFT JOIN codes USING (fare_bin)
