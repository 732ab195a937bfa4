WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
),
decked AS (
    SELECT coalesce(nullif(cabin[1], ''), 'M') AS deck, pclass AS own_class
    FROM passengers
)
SELECT
    deck,
    pclass,
    count(*) FILTER (own_class = pclass) AS n_rows,
    100 * count(*) FILTER (own_class = pclass) / count(*) AS pct
FROM decked, (SELECT DISTINCT pclass FROM passengers)
GROUP BY deck, pclass
