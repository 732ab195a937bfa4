WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
),
ages AS (
    SELECT sex, pclass, (quantile_disc(age, 0.5) - quantile_disc(-age, 0.5)) / 2 AS median_age
    FROM passengers
    GROUP BY ALL
),
filled AS (
    SELECT survived, p.age IS NULL AS was_missing, coalesce(p.age, median_age) AS age
    FROM passengers p
    JOIN ages USING (sex, pclass)
    WHERE median_age IS NOT NULL
),
age_edges AS (
    SELECT coalesce(list(DISTINCT edge ORDER BY edge), []) AS edges
    FROM (
        SELECT v[k + 1] + coalesce(v[k + 2] - v[k + 1], 0) * (r / 10) AS edge
        FROM (
            SELECT v, (len(v) - 1) * i // 10 AS k, (len(v) - 1) * i % 10 AS r
            FROM (SELECT list(age ORDER BY age) AS v FROM filled WHERE age IS NOT NULL),
                range(11) steps(i)
            WHERE v IS NOT NULL
        )
    )
),
binned AS (
    SELECT *, len([e FOR e IN age_edges.edges[2:] IF e < age])::INT AS age_bin
    FROM filled, age_edges
)
SELECT
    age_bin,
    edges[age_bin + 1] AS lower_edge,
    coalesce(edges[age_bin + 2], edges[age_bin + 1]) AS upper_edge,
    count(*) AS n_rows,
    count(*) FILTER (was_missing) AS n_filled,
    count(*) FILTER (survived = 0) AS n_died,
    count(*) FILTER (survived = 1) AS n_survived
FROM binned
GROUP BY 1, 2, 3
