WITH numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (SELECT * REPLACE (survived::DOUBLE AS survived) FROM feature_matrix)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^f[0-9]')))
),
scales AS (
    SELECT feature, avg(value) AS mean, stddev_pop(value) AS deviation
    FROM numbers
    WHERE survived IS NOT NULL
    GROUP BY feature
    HAVING min(value) < max(value)
),
scaled AS (
    SELECT
        passenger_id,
        survived::INT AS survived,
        feature,
        coalesce((value - mean) / deviation, value - value) AS z
    FROM numbers
    LEFT JOIN scales USING (feature)
)
SELECT *
FROM scaled PIVOT (
    max(z) FOR feature IN (
        'f01', 'f02', 'f03', 'f04', 'f05', 'f06', 'f07', 'f08', 'f09', 'f10', 'f11', 'f12',
        'f13', 'f14', 'f15', 'f16', 'f17', 'f18', 'f19', 'f20', 'f21', 'f22', 'f23', 'f24'
    )
)
