WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
),
fare_edges AS (
    SELECT coalesce(list(DISTINCT edge ORDER BY edge), []) AS edges
    FROM (
        SELECT v[k + 1] + coalesce(v[k + 2] - v[k + 1], 0) * (r / 13) AS edge
        FROM (
            SELECT v, (len(v) - 1) * i // 13 AS k, (len(v) - 1) * i % 13 AS r
            FROM (SELECT list(fare ORDER BY fare) AS v FROM passengers WHERE fare IS NOT NULL),
                range(14) steps(i)
            WHERE v IS NOT NULL
        )
    )
),
age_edges AS (
    SELECT coalesce(list(DISTINCT edge ORDER BY edge), []) AS edges
    FROM (
        SELECT v[k + 1] + coalesce(v[k + 2] - v[k + 1], 0) * (r / 10) AS edge
        FROM (
            SELECT v, (len(v) - 1) * i // 10 AS k, (len(v) - 1) * i % 10 AS r
            FROM (SELECT list(age ORDER BY age) AS v FROM passengers WHERE age IS NOT NULL),
                range(11) steps(i)
            WHERE v IS NOT NULL
        )
    )
)
SELECT
    split,
    passenger_id,
    if(fare IS NULL, NULL, len([e FOR e IN fare_edges.edges[2:] IF e < fare])::INT) AS fare_bin,
    fare_edges.edges[fare_bin + 1] AS fare_lower,
    coalesce(fare_edges.edges[fare_bin + 2], fare_lower) AS fare_upper,
    if(age IS NULL, NULL, len([e FOR e IN age_edges.edges[2:] IF e < age])::INT) AS age_bin,
    age_edges.edges[age_bin + 1] AS age_lower,
    coalesce(age_edges.edges[age_bin + 2], age_lower) AS age_upper
FROM passengers, fare_edges, age_edges
