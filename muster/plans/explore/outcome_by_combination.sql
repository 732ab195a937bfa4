WITH train AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM passengers_train
),
age_edges AS (
    SELECT coalesce(list(DISTINCT edge ORDER BY edge), []) AS edges
    FROM (
        SELECT v[k + 1] + coalesce(v[k + 2] - v[k + 1], 0) * (r / 5) AS edge
        FROM (
            SELECT v, (len(v) - 1) * i // 5 AS k, (len(v) - 1) * i % 5 AS r
            FROM (SELECT list(age ORDER BY age) AS v FROM train WHERE age IS NOT NULL),
                range(6) steps(i)
            WHERE v IS NOT NULL
        )
    )
),
fare_edges AS (
    SELECT coalesce(list(DISTINCT edge ORDER BY edge), []) AS edges
    FROM (
        SELECT v[k + 1] + coalesce(v[k + 2] - v[k + 1], 0) * (r / 5) AS edge
        FROM (
            SELECT v, (len(v) - 1) * i // 5 AS k, (len(v) - 1) * i % 5 AS r
            FROM (SELECT list(fare ORDER BY fare) AS v FROM train WHERE fare IS NOT NULL),
                range(6) steps(i)
            WHERE v IS NOT NULL
        )
    )
)
SELECT
    sex,
    pclass,
    if(age IS NULL, -1, len([e FOR e IN age_edges.edges[2:] IF e < age])::INT) AS age_bin,
    if(fare IS NULL, -1, len([e FOR e IN fare_edges.edges[2:] IF e < fare])::INT) AS fare_bin,
    count(*) AS n_rows,
    avg(survived) AS survival_rate
FROM train, age_edges, fare_edges
GROUP BY 1, 2, 3, 4
