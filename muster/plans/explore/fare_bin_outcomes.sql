WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
),
lone_travellers AS (
    SELECT (quantile_disc(fare, 0.5) - quantile_disc(-fare, 0.5)) / 2 AS median_fare
    FROM passengers
    WHERE pclass = 3 AND parch = 0 AND sibsp = 0
),
filled AS (
    SELECT survived, p.fare IS NULL AS was_missing, coalesce(p.fare, median_fare) AS fare
    FROM passengers p, lone_travellers
    WHERE coalesce(p.fare, median_fare) IS NOT NULL
),
fare_edges AS (
    SELECT coalesce(list(DISTINCT edge ORDER BY edge), []) AS edges
    FROM (
        SELECT v[k + 1] + coalesce(v[k + 2] - v[k + 1], 0) * (r / 13) AS edge
        FROM (
            SELECT v, (len(v) - 1) * i // 13 AS k, (len(v) - 1) * i % 13 AS r
            FROM (SELECT list(fare ORDER BY fare) AS v FROM filled WHERE fare IS NOT NULL),
                range(14) steps(i)
            WHERE v IS NOT NULL
        )
    )
),
binned AS (
    SELECT *, len([e FOR e IN fare_edges.edges[2:] IF e < fare])::INT AS fare_bin
    FROM filled, fare_edges
)
SELECT
    fare_bin,
    edges[fare_bin + 1] AS lower_edge,
    coalesce(edges[fare_bin + 2], edges[fare_bin + 1]) AS upper_edge,
    count(*) AS n_rows,
    count(*) FILTER (was_missing) AS n_filled,
    count(*) FILTER (survived = 0) AS n_died,
    count(*) FILTER (survived = 1) AS n_survived
FROM binned
GROUP BY 1, 2, 3
