WITH passengers AS (
    SELECT true AS is_train, * FROM passengers_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM passengers_test
),
measures AS (
    SELECT is_train, 'age' AS feature, if(isnan(age), NULL, age) AS value FROM passengers
    UNION ALL
    SELECT is_train, 'fare', if(isnan(fare), NULL, fare) FROM passengers
),
sorted AS (
    SELECT feature, list(value ORDER BY value) AS known
    FROM measures
    WHERE is_train AND value IS NOT NULL
    GROUP BY feature
),
deciles AS (
    SELECT feature, [known[(len(known) * i + 9) // 10] FOR i IN range(1, 10)] AS cuts FROM sorted
),
placed AS (
    SELECT
        is_train,
        feature,
        if(value IS NULL, NULL, coalesce(len([c FOR c IN cuts IF c < value]), 0))::VARCHAR AS cell
    FROM measures
    LEFT JOIN deciles USING (feature)
    UNION ALL
    SELECT
        is_train,
        unnest(['pclass', 'sex', 'sibsp', 'parch', 'embarked']),
        unnest([pclass::VARCHAR, sex, sibsp::VARCHAR, parch::VARCHAR, embarked])
    FROM passengers
),
cells AS (
    SELECT feature, count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test
    FROM placed
    GROUP BY feature, cell
),
shares AS (
    SELECT
        *,
        (2 * n_train + 1) / sum(2 * n_train + 1) OVER (PARTITION BY feature) AS p,
        (2 * n_test + 1) / sum(2 * n_test + 1) OVER (PARTITION BY feature) AS q
    FROM cells
)
SELECT
    feature,
    count(*) AS n_cells,
    sum(if(n_train = 0, n_test, 0)) / nullif(sum(n_test), 0) AS unseen_share,
    sum((q - p) * ln(q / p)) AS psi
FROM shares
GROUP BY feature
